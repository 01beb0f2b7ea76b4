"""Benchmark decontamination by size-partitioned MinHash containment search.

Test items are short and documents are long, so their Jaccard similarity is
tiny even when a document quotes an item in full. The search therefore keeps
MinHash sketches of the items only and looks the sketch values up among all
shingles of a document: each value is present with the probability of the
item's containment. Items are partitioned by size; every size class has its
own sketch length, and an item no larger than its sketch is searched by all of
its shingles. Candidates are then verified by the exact share of the item's
shingles that the document holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.storage import documents, stored, without_ids

SHINGLE_WORDS = 5
#: Share of an item's shingles that a document must hold.
CONTAINMENT = 0.8
#: Largest item size (in shingles) of each class, and its sketch length. A
#: document that holds 80 per cent of an item misses a whole sketch of 12 with
#: a chance below 5e-9.
SIZE_CLASSES = [(12, 12), (64, 12), (512, 16), (None, 24)]
#: Tables of items or candidates are broadcast up to this many rows, and shuffled beyond.
BROADCAST_ROWS = 500_000


def _pieces(text: str) -> Column:
    """Lower-case runs of letters and digits, perhaps with an empty piece before and after them."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _words(text: str) -> Column:
    return F.filter(_pieces(text), lambda word: word != "")


def _shingles(words: str, make, size: int = SHINGLE_WORDS) -> Column:
    """``make`` applied to every run of ``size`` words; no run in a shorter text."""
    places = F.sequence(F.lit(0), F.size(words) - size)
    run = F.transform(places, lambda i: make(*[F.get(F.col(words), i + k) for k in range(size)]))
    return F.when(F.size(words) >= size, run)


def _item_shingles(make) -> Column:
    """The shingles of an item; one of fewer words is a shingle as a whole."""
    short = [F.when(F.size("words") == size, _shingles("words", make, size)) for size in range(1, SHINGLE_WORDS)]
    return F.array_distinct(F.coalesce(_shingles("words", make), *short))


def _all_shingles(make, short: list[int]) -> Column:
    """The shingles of a document, and its runs of as many words as the ``short`` items have."""
    whole = _shingles("words", make)
    if not short:
        return whole
    none = F.array().cast("array<bigint>" if make is F.xxhash64 else "array<string>")
    return F.concat(*[F.coalesce(runs, none) for runs in (whole, *[_shingles("words", make, size) for size in short])])


def _spelled(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _small(frame: DataFrame) -> DataFrame:
    """The frame, marked for broadcast if it has few rows."""
    return F.broadcast(frame) if frame.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else frame


def item_sketches(items: DataFrame) -> DataFrame:
    """``item_id, value``: the smallest shingle hashes of each item, as many as its size class asks for."""
    hashed = items.select("item_id", F.array_sort(_item_shingles(F.xxhash64)).alias("values"))
    length = F.lit(SIZE_CLASSES[-1][1])
    for largest, sketch in reversed(SIZE_CLASSES[:-1]):
        length = F.when(F.size("values") <= largest, sketch).otherwise(length)
    return hashed.select("item_id", F.explode(F.slice("values", F.lit(1), length)).alias("value"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, item_shingles, found, containment`` for every document that holds a test item.

    Texts are compared by lower-case words without punctuation, however long they
    are. An item under five words is held by every text that has its words in a
    row. Null texts hold nothing, and items without words are never held. Repeated documents and items are each reported once
    per pair of ids.
    """
    items = stored(
        benchmark.select("item_id", _words("text").alias("words"))
        .select("item_id", "words", _item_shingles(_spelled).alias("shingles")).filter("shingles is not null"),
        "benchmark-items",
    )
    sizes = items.filter(F.size("words") < SHINGLE_WORDS).select(F.size("words").alias("size")).distinct().collect()
    short = sorted(row["size"] for row in sizes)
    # An empty piece only adds a value that no item has.
    values = docs.select("doc_id", _pieces("text").alias("words")).select("doc_id", F.explode(_all_shingles(F.xxhash64, short)).alias("value"))
    candidates = stored(
        values.join(_small(item_sketches(items)), "value").groupBy("doc_id", "item_id").agg(F.count("*").alias("hits")), "leak-candidates"
    )
    suspects = _small(candidates.select("doc_id").distinct())
    held = (
        docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi").select("doc_id", _words("text").alias("words"))
        .select("doc_id", F.array_distinct(_all_shingles(_spelled, short)).alias("held"))
    )
    found = F.size(F.array_intersect("shingles", "held"))
    return (
        held.join(_small(candidates), "doc_id").join(_small(items), "item_id")
        .select("doc_id", "item_id", F.size("shingles").alias("item_shingles"), found.alias("found"))
        .withColumn("containment", F.col("found") / F.col("item_shingles"))
        .filter(F.col("containment") >= CONTAINMENT).dropDuplicates(["doc_id", "item_id"])
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    return without_ids(docs, find_leaks(docs, benchmark).select("doc_id").distinct())


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``documents`` that hold an item of ``benchmark``."""
    return find_leaks(documents(spark, data_dir), documents(spark, data_dir, "benchmark"))
