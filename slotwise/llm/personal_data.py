"""Personal data: named patterns, and a semi-Markov conditional random field.

Runs of neighbouring tokens with a digit or an ``@`` are cut into segments.
A candidate segment of up to ``MAX_TOKENS`` tokens is scored as a whole, by
features of its full text (its shape, digit count, check digit, the word
before it), and dynamic programming picks the boundaries and types with the
highest total. The model is trained on strings that a seeded generator spells
in many ways, alone and in lists, so it also finds notations that the patterns
miss. Pattern matches always stay; the model adds spans beside them.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slotwise.llm.storage import documents

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 6
#: Least advantage over plain text for a span that the model adds.
MARGIN = 4.0

# Possessive runs keep each search linear: where a run has no match from its
# start it has none from a later character either.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile("[0-9@]")
#: Characters that end a token; only white space joins tokens to one entity.
_BREAK = re.compile(r"""[\s,:;"'<>\[\]{}=/|]""")
_TOKEN = re.compile(r"\S+")

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and int(part) <= 255)


def pattern_spans(text: str) -> list[Span]:
    """``start, kind, end`` of every pattern match, by start and then kind."""
    found: list[Span] = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if _MARK.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[2] and all(map(_is_byte, m.groups()))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


_CUES = {
    "mail": "email e-mail mail contact write correo courriel", "phone": "phone tel telephone call mobile fax cell telefon teléfono téléphone",
    "card": "card visa mastercard credit karte tarjeta carte", "ip": "ip address host server adresse dirección",
    "other": "version page pages year chapter section no nr license price room code order item",
}
_CUE_OF = {word: cue for cue, listed in _CUES.items() for word in listed.split()}


def _features(span: str, before: str, tokens: int) -> list[str]:
    """Names of the features that hold for a whole candidate segment."""
    digits = _digits(span)
    names = ["any", f"tokens {tokens}", f"digits {min(len(digits), 20)}", f"cue {_CUE_OF.get(before.lower().strip('.:,#'), '')}"]
    names.append("shape " + re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", "9", span))[:24])
    if "@" in span:
        names.append("address" if re.fullmatch(r"[^@\s]+@[^@\s]+\.[^\W\d_]{2,}", span) else "stray at")
    elif re.search(r"[^\W\d_]", span):
        names.append("letters")
    parts = span.split(".")
    if len(parts) == 4 and all(p.isascii() and p.isdigit() and _is_byte(p) for p in parts):
        names.append("four bytes")
    if 13 <= len(digits) <= 19:
        names.append("check digit" if passes_luhn(digits) else "no check digit")
    if 9 <= len(digits) <= 15 and re.search(r"[+() -]", span):
        names.append("grouped number")
    return names


class SegmentModel:
    """Weights of a semi-Markov conditional random field over token runs; type -1 is plain text, one token long."""

    def __init__(self) -> None:
        self.weights: dict[tuple[int, str], float] = defaultdict(float)

    def segments(self, text: str, tokens: list[tuple[int, int]], before: str, i: int) -> list[tuple[int, int, int, list[str]]]:
        """The candidates ``first token, end token, type, features`` that begin with token ``i``."""
        found, cue = [], text[slice(*tokens[i - 1])] if i else before
        for j in range(i + 1, min(len(tokens), i + MAX_TOKENS) + 1):
            names = _features(text[tokens[i][0] : tokens[j - 1][1]], cue, j - i)
            found += [(i, j, kind, names) for kind in range(-1 if j == i + 1 else 0, len(KINDS))]
        return found

    def score(self, kind: int, names: list[str]) -> float:
        return sum(self.weights.get((kind, name), 0.0) for name in names) if kind >= 0 else 0.0

    def best(self, text: str, tokens: list[tuple[int, int]], before: str) -> list[tuple[int, int, int]]:
        """Token ranges and types of the entities in the best segmentation."""
        total, back = [0.0] + [-math.inf] * len(tokens), [None] * (len(tokens) + 1)
        for first in range(len(tokens)):
            for i, j, kind, names in self.segments(text, tokens, before, first):
                value = total[i] + (self.score(kind, names) - MARGIN if kind >= 0 else 0.0)
                if value > total[j]:
                    total[j], back[j] = value, (i, kind)
        found, j = [], len(tokens)
        while j:
            i, kind = back[j]
            if kind >= 0:
                found.append((i, j, kind))
            j = i
        return found[::-1]

    def learn(self, text: str, tokens: list[tuple[int, int]], before: str, truth: set[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the log-likelihood of the true segmentation."""
        candidates = [c for i in range(len(tokens)) for c in self.segments(text, tokens, before, i)]
        scores = [self.score(kind, names) for _, _, kind, names in candidates]
        n = len(tokens)
        ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        order = sorted(range(len(candidates)), key=lambda k: candidates[k][0])
        for k in order:
            i, j = candidates[k][:2]
            ahead[j] = add(ahead[j], ahead[i] + scores[k])
        for k in sorted(order, key=lambda k: -candidates[k][1]):
            i, j = candidates[k][:2]
            behind[i] = add(behind[i], behind[j] + scores[k])
        for k, (i, j, kind, names) in enumerate(candidates):
            if kind >= 0:
                gap = ((i, j, kind) in truth) - math.exp(ahead[i] + scores[k] + behind[j] - ahead[n])
                if abs(gap) > 1e-4:
                    for name in names:
                        self.weights[kind, name] += rate * gap


def _spelled_examples(count: int) -> Iterator[tuple[str, str, int]]:
    """Made-up strings for training: the word before, the string, and its type or -1."""
    draw = random.Random(7)
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    name = lambda: "".join(draw.choice("abcdefghiklmnoprstuvw") for _ in range(draw.randint(2, 9)))
    words = lambda cue: draw.choice(["", "and", "the", name(), *_CUES[cue].split()])
    for _ in range(count):
        yield words("mail"), f"{name()}{draw.choice(['', '.', '_', '+'])}{number(2)}@{name()}.{draw.choice(['com', 'example.org', 'net', 'de'])}", 0
        yield words("ip"), ".".join(str(draw.randint(0, 255)) for _ in range(4)), 1
        body = "4" + number(14)
        card = next(body + d for d in "0123456789" if passes_luhn(body + d))
        yield words("card"), draw.choice(["", " ", "-"]).join(card[k : k + 4] for k in range(0, 16, 4)), 2
        a, b, c = number(3), number(3), number(4)
        yield words("phone"), draw.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+49 {a} {b}{c}", f"+{a[:2]}-{b}-{c}-{a}"]), 3
        yield words("other"), draw.choice([
            number(draw.randint(1, 8)), f"{number(1)}.{number(1)}", f"{number(1)}.{number(1)}.{number(2)}", f"20{number(2)}-0{number(1)}-1{number(1)}",
            f"1{number(1)}:{number(2)}", f"{name()}{number(2)}", f"{number(3)},{number(3)}", f"@{name()}", number(16), number(20), f"{name()}={number(8)}{name()}",
            f"{number(2)} {number(3)}", f"{number(4)} {number(4)}", f"{number(1)}{name()}{number(4)}{name()}{number(5)}",
        ]), -1


def _listed_examples(examples: list[tuple[str, str, int]]) -> Iterator[tuple[str, list[tuple[str, int]]]]:
    """Each example alone, and lists of three of a type, every other one after an example of plain text: the word before, strings and types."""
    for before, text, kind in examples:
        yield before, [(text, kind)]
    plain = [text for _, text, kind in examples if kind < 0]
    for kind in range(len(KINDS)):
        alike = [example for example in examples if example[2] == kind]
        for k in range(0, len(alike), 3):
            yield alike[k][0], [(plain[k], -1)] * (k % 2) + [(text, kind) for _, text, _ in alike[k : k + 3]]


@lru_cache(maxsize=1)
def trained_model() -> SegmentModel:
    model, examples = SegmentModel(), []
    for before, parts in _listed_examples(list(_spelled_examples(150))):
        truth, at = set(), 0
        for part, kind in parts:
            end = at + len(part.split())
            truth |= {(at, end, kind)} if kind >= 0 else set()
            at = end
        text = " ".join(part for part, _ in parts)
        examples.append((text, [m.span() for m in _TOKEN.finditer(text)], before, truth))
    random.Random(8).shuffle(examples)
    for rate in (0.5, 0.3, 0.2, 0.1):
        for example in examples:
            model.learn(*example, rate)
    model.weights = dict(model.weights)
    return model


def _runs(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """The word before each run of tokens with a digit or ``@``, and the tokens' places without outer punctuation."""
    at, run, end = 0, [], -1
    while mark := _MARK.search(text, at):
        begin = mark.start()
        while begin > at and not _BREAK.match(text, begin - 1):
            begin -= 1
        after = _BREAK.search(text, mark.end())
        stop = after.start() if after else len(text)
        if run and not (begin == end + 1 and text[end].isspace()):
            yield _word_before(text, run[0][0]), run
            run = []
        at = end = stop
        piece = text[begin:stop]
        run.append((begin, begin + max(1, len(piece.rstrip("!?." if "(" in piece else ")!?.")))))
    if run:
        yield _word_before(text, run[0][0]), run


def _word_before(text: str, at: int) -> str:
    words = re.findall(r"[^\s,:;\"'<>\[\]{}=/|]+", text[max(0, at - 40) : at])
    return words[-1] if words else ""


def all_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those with the model's added."""
    base = pattern_spans(text)
    added = []
    for before, tokens in _runs(text):
        for i, j, kind in model.best(text, tokens, before):
            start, end = tokens[i][0], tokens[j - 1][1]
            if all(end <= a or b <= start for a, _, b in base):
                added.append((start, kind, end))
    return base, sorted(base + added) if added else base


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _report(model: SegmentModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                base, spans = all_spans(text.as_py() or "", model)
                kinds = [kind for _, kind, _ in base]
                rows.append((*map(kinds.count, range(len(KINDS))), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            if rows:
                types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return run


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every document.

    The counts and ``base_sha256`` cover the pattern matches; ``spans`` lists all
    spans as ``kind:start:end`` in code points. A null or empty text has none;
    repeated rows are judged alike.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(_report(trained_model()), f"doc_id {id_type}, {counts}, base_sha256 string, spans string")


def masked(text: str, model: SegmentModel) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in all_spans(text, model)[1]:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; other columns and null texts stay."""
    model = trained_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = [None if text.as_py() is None else masked(text.as_py(), model) for text in batch.column(place)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return find_personal_data(documents(spark, data_dir))
