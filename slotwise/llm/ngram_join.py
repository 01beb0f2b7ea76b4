"""Jaccard similarity join on word n-grams by vertical partitioning.

The global order of n-grams (their 64-bit hashes) is cut into fragments. Work
on a pair of texts is the sum of independent work on its fragments:

1. Texts with the same n-gram set form a class, found by fingerprint; one text
   stands for it.
2. Every fragment counts, for each class, the n-grams that some other class
   has too. Classes whose summed count is too small for any link are done.
   N-grams seen in several classes of a sample are known to be shared, so each
   text counts them itself: a phrase that a third of all texts have never
   meets in one fragment. The sample decides where n-grams are counted, not
   the result.
3. For the others, n-grams are ordered by how many classes share them, rarest
   first. Two linked classes must share an n-gram in the first few of both
   (the prefix filter).
4. Candidate pairs count their overlap fragment by fragment, and the sum
   decides. Each class first tries the least altered text that it meets, which
   joins large groups of near copies without listing their pairs; then every
   remaining pair of differing components that shares a prefix n-gram is
   counted, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwise.llm import words as w
from slotwise.llm.components import connected_components
from slotwise.llm.storage import documents, stored, with_ids

#: N-grams that one task of a fragment holds at a time, on average.
FRAGMENT_NGRAMS = 4_000_000
#: Fragments at least, so that small inputs are spread too.
LEAST_FRAGMENTS = 32
#: One text in this many is sampled for very common n-grams, and such an n-gram is in at least this share of the sample.
SAMPLE_EVERY, COMMON_SHARE = 100, 0.001
#: Fragments in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 8


def _sets(column: pa.Array, size: int) -> Iterator[tuple[w.Texts, np.ndarray, np.ndarray]]:
    for texts in w.slices(column):
        yield texts, *w.distinct_per_text(*w.shingles(*w.words(texts, fold_case=True), size))


def _fingerprint(doc: np.ndarray, gram: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and two order-free 64-bit fingerprints of each text's set."""
    bounds = np.searchsorted(doc, np.arange(n + 1))
    prints = []
    for salt in (0x2545F4914F6CDD1D, 0x6C62272E07BB0142):
        sums = np.zeros(len(gram) + 1, np.uint64)
        np.cumsum(w.mix(gram ^ np.uint64(salt)), out=sums[1:])
        prints.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return np.diff(bounds), *prints


def _sampled_ngrams(size: int) -> Callable:
    """Every n-gram of each text beside the text's fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc, gram in _sets(batch.column("text"), size):
                _, prints, _ = _fingerprint(doc, gram, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(prints[doc])], ["gram", "print"])

    return run


def common_ngrams(docs: DataFrame, size: int, every: int) -> np.ndarray:
    """Hashes, in order, of n-grams that are very common in a sample and that different texts have.

    At most ``1 / COMMON_SHARE`` times as many as a text has on average.
    """
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    least = max(2, int(COMMON_SHARE * sample.count()))
    found = (
        sample.mapInArrow(_sampled_ngrams(size), "gram long, print long")
        .groupBy("gram").agg(F.count("*").alias("texts"), F.min("print").alias("low"), F.max("print").alias("high"))
        .filter((F.col("texts") >= least) & (F.col("low") < F.col("high"))).select("gram").toArrow()
    )
    return np.sort(found["gram"].to_numpy().astype(np.int64).view(np.uint64))


def _among(gram: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(gram), bool)
    return common[np.minimum(np.searchsorted(common, gram), len(common) - 1)] == gram


def _fingerprints(size: int, common: np.ndarray) -> Callable:
    """Each text's set size, fingerprints and number of ``common`` n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                (*_fingerprint(doc, gram, len(texts)), np.bincount(doc[_among(gram, common)], minlength=len(texts)))
                for texts, doc, gram in _sets(batch.column("text"), size)
            ]
            if parts:
                values = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*parts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *values], ["doc_id", "n", "print", "check", "common"])

    return run


def _spread(size: int, fragments: int, common: np.ndarray) -> Callable:
    """The n-grams that aren't ``common``, dealt to fragments as packed arrays: prints, set sizes and 32-bit positions.

    Of texts with the same set, a task deals one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt: set[int] = set()
        for batch in batches:
            for texts, doc, gram in _sets(batch.column("text"), size):
                _, prints, _ = _fingerprint(doc, gram, len(texts))
                new = np.zeros(len(texts), bool)
                for k, value in enumerate(prints.tolist()):
                    new[k] = value not in dealt
                    dealt.add(value)
                rest = new[doc] & ~_among(gram, common)
                doc, gram = doc[rest], gram[rest]
                if not len(gram):
                    continue
                fragment = ((gram >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
                order = np.argsort(fragment.astype(np.uint16 if fragments < 1 << 16 else np.int64), kind="stable")
                bounds = np.searchsorted(fragment[order], np.arange(fragments + 1, dtype=np.uint64))
                rows = []
                for k in np.flatnonzero(np.diff(bounds)):
                    part = order[bounds[k] : bounds[k + 1]]
                    held, counts = np.unique(doc[part], return_counts=True)
                    rows.append((int(k), prints[held].tobytes(), counts.astype(np.int32).tobytes(),
                                 gram[part].astype(np.uint32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                    ["fragment", "prints", "counts", "grams"],
                )

    return run


def _shared(table: pa.Table) -> pa.Table:
    """For each class of a fragment, how many of its n-grams another class has too."""
    joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    prints, counts, grams = joined("prints", np.int64), joined("counts", np.int32), joined("grams", np.uint32)
    bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    names, first = np.unique(prints, return_index=True)
    once = np.zeros(len(prints), bool)
    once[first] = True
    grams = grams[np.repeat(once, counts)]
    text = np.repeat(np.arange(len(first)), counts[np.sort(first)])
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    same = ranked[1:] == ranked[:-1]
    common = np.zeros(len(grams), bool)
    common[order[1:]] |= same
    common[order[:-1]] |= same
    shared = np.bincount(text[common], minlength=len(first))
    some = shared > 0
    return pa.table({"print": pa.array(prints[np.sort(first)][some], pa.int64()), "shared": pa.array(shared[some], pa.int64())})


def _segments(size: int) -> Callable:
    """Each text's n-grams, one row for every overlap fragment that it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, doc, gram in _sets(batch.column("text"), size):
                if not len(gram):
                    continue
                fragment = (gram >> np.uint64(61)).astype(np.int64)
                new = np.ones(len(gram), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (fragment[1:] != fragment[:-1])
                start = np.flatnonzero(new)
                lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(gram)), pa.int32()), pa.array(gram.view(np.int64)))
                ids = batch.column("doc_id").take(pa.array(doc[start] + texts.first))
                yield pa.RecordBatch.from_arrays([ids, pa.array(fragment[start]), lists], ["doc_id", "fragment", "grams"])

    return run


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b, n_a, n_b``) whose summed overlap reaches the similarity."""
    left = segments.select(F.col("doc_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = segments.select(F.col("doc_id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    overlap = (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("part"))
        .groupBy("a", "b", "n_a", "n_b").agg(F.sum("part").alias("both"))
    )
    return overlap.filter(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _within_reach(percent: int) -> Column:
    """Whether a pair can link whose first common n-gram is the one at hand.

    ``ahead`` counts a text's shared n-grams from that one on in the global
    order; the pair has no more in common than that. A later common n-gram of
    the pair may fail this test, but its first does not if they link.
    """
    most = F.least("ahead_a", "ahead_b")
    return 100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when the Jaccard similarity of their sets of ``size``-word
    n-grams (A-Z lower-cased) is at least ``percent`` per cent. ``component_id``
    is the smallest id that links lead to. Texts with fewer words than ``size``
    have one n-gram, all their words; null and wordless texts have none and link
    with nothing. Repeated rows give repeated rows of the same component.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    common = common_ngrams(docs, size, SAMPLE_EVERY)
    prints = stored(docs.mapInArrow(_fingerprints(size, common), f"doc_id {id_type}, n long, print long, check long, common long"), "ngram-prints")
    same = ["n", "print", "check"]
    classes = prints.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.max("common").alias("common"))

    total = prints.agg(F.sum("n")).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, total // FRAGMENT_NGRAMS)
    shared = (
        docs.mapInArrow(_spread(size, fragments, common), "fragment long, prints binary, counts binary, grams binary")
        .groupBy("fragment").applyInArrow(_shared, "print long, shared long")
        .groupBy("print").agg(F.sum("shared").alias("shared"))
    )
    alive = stored(
        classes.join(shared, "print", "left").filter(100 * (F.coalesce("shared", F.lit(0)) + F.col("common")) >= percent * F.col("n"))
        .select(F.col("class_id").alias("doc_id"), "n"),
        "ngram-alive",
    )
    segments = stored(
        with_ids(docs, alive.select("doc_id")).dropDuplicates(["doc_id"]).mapInArrow(_segments(size), f"doc_id {id_type}, fragment long, grams array<long>"),
        "ngram-segments",
    )
    links = _component_links(alive, segments, percent)
    labels = connected_components(links).withColumnRenamed("node", "class_id")
    groups = classes.join(labels, "class_id", "left").select(*same, F.coalesce("label", "class_id").alias("component_id"))
    return prints.join(groups, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _prefixes(alive: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """``gram, doc_id, n, altered, ahead``: the rarest shared n-grams of each text, enough to meet every text it links with."""
    grams = segments.select("doc_id", F.explode("grams").alias("gram"))
    held = grams.groupBy("gram").agg(F.count("*").alias("holders")).filter("holders > 1")
    needed = F.ceil(F.col("n") * percent / 100)
    return (
        grams.join(held, "gram").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("ranked"))
        .join(alive, "doc_id")
        .withColumn("reach", (F.size("ranked") - needed + 1).cast("int")).filter("reach > 0")
        .withColumn("common", F.size("ranked"))
        .select("doc_id", "n", "common", F.posexplode(F.slice("ranked", F.lit(1), F.col("reach"))).alias("place", "g"))
        .select(F.col("g.gram").alias("gram"), "doc_id", "n", (F.col("n") - F.col("common")).alias("altered"), (F.col("common") - F.col("place")).alias("ahead"))
    )


def _component_links(alive: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Links that connect every pair of linked texts, directly or through others."""
    prefixes = stored(_prefixes(alive, segments, percent), "ngram-prefixes")

    hubs = prefixes.groupBy("gram").agg(
        F.min(F.struct("altered", "doc_id", "n", "ahead")).alias("hub"), F.count("*").alias("k")
    ).filter("k > 1")
    side = lambda name, origin="": [F.col(f"{origin}{c}").alias(f"{to}{name}") for c, to in (("doc_id", ""), ("n", "n_"), ("ahead", "ahead_"))]
    votes = (
        prefixes.join(hubs, "gram").select(*side("a"), *side("b", "hub.")).filter("a <> b").filter(_within_reach(percent))
        .groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("votes"))
    )
    favourite = Window.partitionBy("a").orderBy(F.desc("votes"), "b")
    first = _links(votes.withColumn("rank", F.row_number().over(favourite)).filter("rank = 1").drop("rank", "votes"), segments, percent).checkpoint()

    labels = connected_components(first).withColumnRenamed("node", "doc_id")
    labelled = stored(prefixes.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")), "ngram-labelled")
    main = labelled.groupBy("gram", "label").agg(F.count("*").alias("k")).groupBy("gram").agg(
        F.max(F.struct("k", "label"))["label"].alias("main"), F.count("*").alias("labels")
    ).filter("labels > 1")
    listed = labelled.join(main, "gram")
    strays = listed.filter("label <> main").select("gram", *side("a"), F.col("label").alias("label_a"))
    others = listed.select("gram", *side("b"), F.col("label").alias("label_b"), "main")
    rest = (
        strays.join(others, "gram").filter("label_a <> label_b").filter("label_b = main or a < b").filter(_within_reach(percent))
        .select("a", "b", "n_a", "n_b").distinct()
    )
    return first.union(_links(rest, segments, percent))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` linked at 85 per cent of their four-word shingles."""
    return similar_groups(documents(spark, data_dir), size=4, percent=85)
