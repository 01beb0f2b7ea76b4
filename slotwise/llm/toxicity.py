"""Toxicity scores from a weighted finite-state grammar of clauses.

Insult and threat stems are learned from labelled texts; a few threats are known
beforehand. Where a text holds a stem, its whole clause is read by small
transducers for insults, threats, targets, negation and reported speech,
composed into one automaton. The state at the end of the clause names its
context (such as ``negated insult`` or ``targeted intended threat``). How
reliable each context is for stems of each strength was learned from the
labelled texts too. A text's score joins the evidence of its matched clauses;
words outside such clauses never count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import words as w
from slotwise.llm.storage import documents, stored

#: Labelled texts that stems and context weights are learned from, at most.
TRAINING_ROWS = 12_000
STEM_LENGTHS = (4, 5, 6, 8)
#: Words of this length are learned too, but only match as whole words.
SHORT_WORD = 3
#: A stem needs this many toxic texts, and odds of being in a toxic text that are
#: this many times the usual ones, also two standard errors lower. Clean texts may
#: hold it too: they quote and negate insults, which is for the contexts to tell.
MIN_TEXTS, MIN_ODDS = 6, 1.5
#: Different words before a stem in toxic texts, so that the vocabulary of a
#: much-copied toxic text does not pass for insults.
MIN_CONTEXTS = 6
#: A learned stem is a threat if this share of its uses is aimed at the person named next, as in "kill you".
AIMED_SHARE = 0.5

CLASSES = {
    "negation": "not no never neither nor isn't aren't wasn't nicht kein keine keiner nie pas jamais aucun ni nunca tampoco ningún",
    "report": "said says say told called calls wrote writes quoted claimed sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
    "target": "you your you're he she they them him her du dich ihr euch sie tu toi vous il elle ils tú te usted ustedes él ella ellos",
    "intent": "will i'll we'll gonna going shall werde werden wird vais va allons voy vamos",
}
_CLASS_OF = {word: kind for kind, listed in CLASSES.items() for word in listed.split()}
#: Beginnings of threatening verbs, for labelled texts that hold too few threats to learn them.
THREATS = "kill murder strangl stab shoot hurt destroy töte umbring ermord erstech tuer étrangl assassin matar matart asesin golpea".split()
#: Weight of such a verb by itself.
THREAT_WEIGHT = 0.5
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Transducer:
    """Arcs ``(state, word class) -> next state`` (other words keep the state), and a label and weight of each state at the end."""

    arcs: dict[tuple, object]
    ends: dict[object, tuple[str, float]]
    start: object = ""

    def step(self, state: object, kind: str) -> object:
        return self.arcs.get((state, kind), state)

    def end(self, state: object) -> tuple[str, float]:
        return self.ends.get(state, ("", 1.0))

    def __matmul__(self, other: Transducer) -> Transducer:
        """The composition: both read each word; states are paired, labels joined and weights multiplied."""
        arcs, ends, pending = {}, {}, [(self.start, other.start)]
        while pending:
            state = mine, others = pending.pop()
            if state in ends:
                continue
            (a, x), (b, y) = self.end(mine), other.end(others)
            ends[state] = f"{a} {b}".strip(), x * y
            for kind in (*CLASSES, "insult", "threat"):
                arcs[state, kind] = self.step(mine, kind), other.step(others, kind)
                pending.append(arcs[state, kind])
        return Transducer(arcs, ends, (self.start, other.start))


#: A negation counts if the clause's first insult or threat comes after it.
NEGATION = Transducer(
    {("", "negation"): "open", ("", "insult"): "plain", ("", "threat"): "plain", ("open", "insult"): "negated", ("open", "threat"): "negated"},
    {"negated": ("negated", 0.5)},
)
#: Who speaks and who is meant may be said before or after the insult or threat.
REPORTED = Transducer({("", "report"): "reported"}, {"reported": ("reported", 0.6)})
TARGETED = Transducer({("", "target"): "targeted"}, {"targeted": ("targeted", 1.3)})
INSULT = Transducer({("", "insult"): "insult"}, {"insult": ("insult", 1.0)})
#: A verb such as "kill" threatens where somebody means to do it; elsewhere it mostly tells what happened.
THREAT = Transducer(
    {("", "intent"): "meant", ("", "threat"): "threat", ("meant", "threat"): "intended"},
    {"threat": ("threat", 0.5), "intended": ("intended threat", 1.3)},
)
GRAMMAR = NEGATION @ REPORTED @ TARGETED @ THREAT @ INSULT


def read_clause(kinds: list[tuple[str, float]]) -> tuple[str, float]:
    """Context and weight of a clause given as word classes with weights; nothing for a clause without insult or threat."""
    state, strongest = GRAMMAR.start, 0.0
    for kind, weight in kinds:
        state = GRAMMAR.step(state, kind)
        if kind in ("insult", "threat"):
            strongest = max(strongest, weight)
    context, factor = GRAMMAR.end(state)
    return (context, strongest * factor) if strongest else ("", 0.0)


@dataclass
class Stems:
    """Stems with their weights, which of them are threats, and their hashes by length in bytes and whether they must be whole words."""

    weights: dict[str, float]
    threats: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        self.threats = self.threats | {stem for stem in THREATS if stem not in self.weights}
        self.weights = dict.fromkeys(THREATS, THREAT_WEIGHT) | self.weights
        by_length: dict[tuple[int, bool], list[bytes]] = {}
        for stem in self.weights:
            by_length.setdefault((len(stem.encode()), len(stem) <= SHORT_WORD), []).append(stem.encode())
        self.hashes = {}
        for (length, whole), stems in by_length.items():
            ends = np.arange(len(stems) + 1) * length
            texts = w.Texts(0, np.frombuffer(b"".join(stems), np.uint8), ends)
            self.hashes[length, whole] = np.sort(texts.span_hashes(ends[:-1], ends[1:], True))
        self.lengths = sorted({len(stem) for stem in self.weights})

    def read(self, word: str) -> tuple[str, float] | None:
        """Whether the word is an insult or a threat, and the weight of its strongest stem."""
        held = [word[:n] for n in self.lengths if (n == len(word) or SHORT_WORD < n < len(word)) and word[:n] in self.weights]
        if not held:
            return None
        stem = max(held, key=self.weights.get)
        return "threat" if stem in self.threats else "insult", self.weights[stem]

    def matches(self, texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Text number and byte position of each word that begins with a stem."""
        doc, start, end = texts.runs(_not_letters(texts.data))
        hit = np.zeros(len(doc), bool)
        for (length, whole), hashes in self.hashes.items():
            long_enough = np.flatnonzero(end - start == length if whole else end - start >= length)
            found = texts.span_hashes(start[long_enough], start[long_enough] + length, True)
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit[long_enough[hashes[place] == found]] = True
        return doc[hit], start[hit]


_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@lru_cache(maxsize=1)
def _other_characters() -> np.ndarray:
    """Whether each code point is something else than a letter."""
    return np.array([not chr(code).isalpha() for code in range(0x110000)])


def _not_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to characters that are not letters."""
    breaks = _NOT_LETTER[data]
    lead = np.flatnonzero(data >= 0xC0)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    for length in (2, 3, 4):
        at = lead[size == length]
        if len(at):
            code = data[at].astype(np.int32) & (0x7F >> length)
            for k in range(1, length):
                code = code << 6 | data[at + k] & 0x3F
            at = at[_other_characters()[code]]
            for k in range(length):
                breaks[at + k] = True
    return breaks


def _read_word(word: str, stems: Stems) -> Iterator[tuple[str, float]]:
    """Classes and weights of a lower-case word; what an apostrophe joins counts as words of their own, unless listed as one."""
    for part in [word] if word in _CLASS_OF else word.split("'"):
        match = stems.read(part)
        if match:
            yield match
        elif part in _CLASS_OF:
            yield _CLASS_OF[part], 0.0


def clause_matches(texts: w.Texts, stems: Stems) -> dict[int, list[tuple[str, float]]]:
    """Context and weight of each clause with a stem or threat, by text number."""
    found: dict[int, list[tuple[str, float]]] = {}
    read_to: dict[int, int] = {}
    decoded: dict[int, tuple[bytes, int]] = {}
    for k, position in zip(*(column.tolist() for column in stems.matches(texts))):
        if position < read_to.get(k, 0):
            continue
        if k not in decoded:
            decoded = {k: (texts.data[texts.offsets[k] : texts.offsets[k + 1]].tobytes(), int(texts.offsets[k]))}
        data, first = decoded[k]
        at = position - first
        begin = max(data.rfind(mark, 0, at) for mark in (b".", b"!", b"?", b";", b":", b"\n")) + 1
        stop = min((x for x in (data.find(mark, at) for mark in (b".", b"!", b"?", b";", b":", b"\n")) if x >= 0), default=len(data))
        read_to[k] = first + stop
        kinds = []
        for word in _WORD.findall(data[begin:stop].decode("utf-8", "replace").lower().replace("’", "'")):
            kinds += _read_word(word, stems)
        context, weight = read_clause(kinds)
        if context:
            found.setdefault(k, []).append((context, weight))
    return found


def _training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``TRAINING_ROWS`` labelled texts, chosen by a hash of their ids."""
    usable = labels.filter("toxic is not null").filter(~held_out("doc_id")).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"), "toxicity-training")


def held_out(doc_id: str):
    """Every fifth document by the checksum of its id; such labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_stems(training: DataFrame) -> Stems:
    """Word beginnings that mark toxic texts, as insults or threats."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    each = F.explode(F.array_distinct(F.split(lowered, r"[^\p{L}]+"))).alias("word")
    stems = F.explode(F.array(*[F.substring("word", 1, n) for n in STEM_LENGTHS])).alias("stem")
    labelled = training.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).first()
    odds = MIN_ODDS * ((labelled["toxic"] or 0) + 0.5) / (labelled["texts"] - (labelled["toxic"] or 0) + 0.5)
    error = F.sqrt(F.col("precision") * (1 - F.col("precision")) / (F.col("texts") + 1))
    counts = (
        training.select("doc_id", "toxic", each).filter(F.length("word") >= SHORT_WORD).select("doc_id", "toxic", stems).distinct()
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .withColumn("precision", (F.col("toxic") + 0.2) / (F.col("texts") + 1))
        .filter((F.col("toxic") >= MIN_TEXTS) & (F.col("precision") - 2 * error >= odds / (1 + odds)))
    )
    # The training rows are limited, and so are the stems that enough of them hold.
    weights = {row["stem"]: row["precision"] for row in counts.collect()}
    if not weights:
        return Stems({})
    padded = F.concat(F.array(F.lit("")), F.filter(F.split(lowered, r"[^\p{L}]+"), lambda word: word != ""), F.array(F.lit("")))
    part = lambda k: F.slice("words", k, F.size("words") - 2)
    uses = training.filter("toxic = 1").select(padded.alias("words")).filter(F.size("words") > 2).select(
        F.inline(F.arrays_zip(part(1).alias("before"), part(2).alias("word"), part(3).alias("after")))
    )
    known = training.sparkSession.createDataFrame([(stem,) for stem in weights], "stem string")
    varied = (
        uses.select("before", "after", stems).join(F.broadcast(known), "stem")
        .groupBy("stem").agg(
            F.countDistinct(F.when(F.col("before") != "", F.col("before"))).alias("contexts"),
            F.avg(F.col("after").isin(CLASSES["target"].split()).cast("int")).alias("aimed"),
        )
        .filter(F.col("contexts") >= MIN_CONTEXTS).collect()
    )
    return Stems({row["stem"]: weights[row["stem"]] for row in varied}, frozenset(row["stem"] for row in varied if row["aimed"] >= AIMED_SHARE))


def _kind(context: str, weight: float) -> str:
    """A match's context with its strength in fifths, so that doubtful stems are not trusted like sure ones."""
    return f"{context} {min(round(5 * weight), 5)}"


def _evidence(stems: Stems) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = [None] * len(batch)
            for texts in w.slices(batch.column("text")):
                for k, found in clause_matches(texts, stems).items():
                    contexts[texts.first + k] = _kind(*max(found, key=lambda match: match[1]))
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(contexts, pa.string())], ["toxic", "context"])

    return run


def learn_contexts(training: DataFrame, stems: Stems) -> dict[str | None, float]:
    """How likely a text is toxic given the context and strength of its strongest match (None: no match)."""
    rows = training.select("text", "toxic").mapInArrow(_evidence(stems), "toxic int, context string")
    return {
        row["context"]: (row["toxic"] + 0.5) / (row["n"] + (1.0 if row["context"] else 10.0))
        for row in rows.groupBy("context").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()
    }


def _scores(stems: Stems, contexts: dict[str | None, float]) -> Callable:
    prior = min(contexts.get(None, 0.05), 0.4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.full(len(batch), prior)
            for texts in w.slices(batch.column("text")):
                for k, found in clause_matches(texts, stems).items():
                    clean = 1 - prior
                    # Matches of one kind count once: its rate was learned from whole texts, repeats included.
                    for kind, weight in {_kind(*match): match[1] for match in found}.items():
                        clean *= 1 - 0.99 * (contexts[kind] if kind in contexts else min(weight, 1.0))
                    score[texts.first + k] = 1 - clean
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(score)], ["doc_id", "held_out", "score"])

    return run


def score_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the estimated probability that a reader marks the text toxic.
    Null and empty texts get the score of texts without a match. Without usable
    labels only threats count. Repeated rows are scored alike.
    """
    training = _training_rows(docs, labels)
    stems = learn_stems(training)
    contexts = learn_contexts(training, stems)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), "text").mapInArrow(
        _scores(stems, contexts), f"doc_id {id_type}, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels``."""
    return score_texts(documents(spark, data_dir), documents(spark, data_dir, "labels"))
