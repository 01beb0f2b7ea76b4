"""Quality rules: text statistics and robust multivariate outlier rejection.

Each text gets a vector of transformed statistics. For every language and
source the minimum-covariance-determinant estimate of location and scatter is
computed over all of its texts and drawn towards that of the whole language, the
more so the fewer texts the group has. Texts at a large Mahalanobis distance from
their group are rejected. The concentration steps run as Spark aggregations:
rows are summed per group and distance bin, and the bins nearest the centre
that hold ``CORE_SHARE`` of the group give the next estimate. A group, however
large, is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slotwise.llm import words as w
from slotwise.llm.storage import documents, stored, without_ids

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks"]

#: Share of a group's texts, nearest to its centre, that the estimate is made from.
CORE_SHARE = 0.6
#: Concentration steps; the estimate settles after two or three.
STEPS = 4
#: The whole language counts as so many texts in the estimate of each of its sources.
LANGUAGE_TEXTS = 50
#: A text farther than this from its group's centre is rejected.
MAX_DISTANCE = 7.5
#: Smallest standard deviation assumed for each feature, so that a statistic
#: that is constant in most texts does not reject every small deviation.
FLOORS = {"word_length": 0.06, "symbols": 0.08, "repeats": 0.12, "upper": 0.05, "marks": 0.08}
FEATURES = list(FLOORS)

_flag = lambda chars: np.isin(np.arange(256), np.frombuffer(chars, np.uint8))
_SYMBOLS = _flag(b"#*$%&|<>")
_UPPER = _flag(bytes(range(ord("A"), ord("Z") + 1)))
_MARKS = _flag(b"!?=+@^~_{}[]\\/")
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_NEWLINE = _flag(b"\n")


def _repeated(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does its text hold it more than once; and is it not the first one."""
    _, first, group, count = np.unique(
        w.mix(value + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
        return_index=True, return_inverse=True, return_counts=True,
    )
    later = np.ones(len(value), bool)
    later[first] = False
    return count[group] > 1, later


def _slice_statistics(texts: w.Texts) -> dict[str, np.ndarray]:
    data, n = texts.data, len(texts)
    white = w.WHITE[data]
    doc, start, end = texts.runs(white)
    out = {
        "n_words": np.bincount(doc, minlength=n),
        "word_chars": texts.per_text(~white & ~_CONTINUATION[data]),
        "n_symbols": texts.per_text(_SYMBOLS[data]),
        "n_upper": texts.per_text(_UPPER[data]),
        "n_marks": texts.per_text(_MARKS[data]),
    }
    line_doc, line_start, line_end = texts.runs(_NEWLINE[data])
    words_before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~white, out=words_before[1:])
    written = words_before[line_end] > words_before[line_start]
    line_doc, line_start, line_end = line_doc[written], line_start[written], line_end[written]
    _, later = _repeated(line_doc, texts.span_hashes(line_start, line_end))
    out["n_dup_lines"] = np.bincount(line_doc[later], minlength=n)
    covered = np.zeros(len(doc) + 2, bool)
    full = np.flatnonzero(doc[2:] == doc[:-2])
    if len(full):
        window_doc, window = w.shingles(doc, texts.span_hashes(start, end), 3)
        long_enough = out["n_words"][window_doc] >= 3
        again, _ = _repeated(window_doc[long_enough], window[long_enough])
        for k in range(3):
            covered[full[again] + k] = True
    out["n_repeat_words"] = np.bincount(doc[covered[: len(doc)]], minlength=n)
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_slice_statistics(texts) for texts in w.slices(batch.column("text"))]
        if not parts:
            continue
        columns = [batch.column(name) for name in batch.schema.names if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        values = [pa.array(np.concatenate([part[name] for part in parts]), pa.int64()) for name in STATISTICS]
        yield pa.RecordBatch.from_arrays(columns + values, names + STATISTICS)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts in ``STATISTICS`` for every text (null: an empty text).

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their code points, ``n_dup_lines`` lines with a word that equal an
    earlier line, and ``n_repeat_words`` words in three-word windows that occur
    at least twice in the text.
    """
    slim = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(_statistics, f"doc_id {id_type}, lang string, source string, " + ", ".join(f"{s} long" for s in STATISTICS))


def _features() -> list[Column]:
    """The transformed statistics: logs of sizes, arcsine roots of shares."""
    chars, count = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / whole)))
    return [
        F.log((F.col("word_chars") + 5) / (F.col("n_words") + 1)).alias("word_length"),
        share("n_symbols", count).alias("symbols"),
        share("n_repeat_words", count).alias("repeats"),
        share("n_upper", chars).alias("upper"),
        share("n_marks", count).alias("marks"),
    ]


_PAIRS = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
_GROUP = ["group_lang", "group_source"]
_ESTIMATE = [f"c{i}" for i in range(len(FEATURES))] + [f"p{i}_{j}" for i, j in _PAIRS]


def _invert(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse scatter of each group from its sums."""
    size, floors = len(FEATURES), np.diag(np.square(list(FLOORS.values())))
    for frame in frames:
        n = frame["n"].to_numpy(float)[:, None]
        centre = frame[[f"s{i}" for i in range(size)]].to_numpy(float) / n
        scatter = np.zeros((len(frame), size, size))
        for i, j in _PAIRS:
            scatter[:, i, j] = scatter[:, j, i] = frame[f"q{i}_{j}"] / n[:, 0] - centre[:, i] * centre[:, j]
        inverse = np.linalg.inv(scatter + floors)
        out = frame[[*_GROUP, "n"]].copy()
        for i in range(size):
            out[f"c{i}"] = centre[:, i]
        for i, j in _PAIRS:
            out[f"p{i}_{j}"] = inverse[:, i, j]
        yield out


def _draw_to_language(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each source's centre and scatter averaged with its language's (columns ``all_...``), weighted by the source's texts."""
    size = len(FEATURES)

    def parts(frame: pd.DataFrame, prefix: str) -> tuple[np.ndarray, np.ndarray]:
        inverse = np.zeros((len(frame), size, size))
        for i, j in _PAIRS:
            inverse[:, i, j] = inverse[:, j, i] = frame[f"{prefix}p{i}_{j}"]
        return frame[[f"{prefix}c{i}" for i in range(size)]].to_numpy(float), np.linalg.inv(inverse)

    for frame in frames:
        (centre, scatter), (usual, spread) = parts(frame, ""), parts(frame, "all_")
        own = (frame["n"] / (frame["n"] + LANGUAGE_TEXTS)).to_numpy(float)[:, None]
        centre = own * centre + (1 - own) * usual
        inverse = np.linalg.inv(own[:, :, None] * scatter + (1 - own[:, :, None]) * spread)
        out = frame[[*_GROUP, "n"]].copy()
        for i in range(size):
            out[f"c{i}"] = centre[:, i]
        for i, j in _PAIRS:
            out[f"p{i}_{j}"] = inverse[:, i, j]
        yield out


def _distance() -> Column:
    """Squared Mahalanobis distance of a row to its group's estimate."""
    gap = [F.col(name) - F.col(f"c{i}") for i, name in enumerate(FEATURES)]
    terms = [gap[i] * gap[j] * F.col(f"p{i}_{j}") * (1 if i == j else 2) for i, j in _PAIRS]
    return F.greatest(F.lit(0.0), sum(terms[1:], terms[0]))


def _with_estimate(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    same = [vectors[c].eqNullSafe(estimate[c]) for c in _GROUP]
    return vectors.join(estimate, same[0] & same[1]).drop(*[estimate[c] for c in _GROUP])


def robust_distances(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (group columns and features) with ``distance`` to their group's robust centre."""
    # Every text counts for its source and, with a null source, for its whole language.
    levels = vectors.select("group_lang", F.explode(F.array("group_source", F.lit(None))).alias("group_source"), *FEATURES)
    schema = "group_lang string, group_source string, n long, " + ", ".join(f"{c} double" for c in _ESTIMATE)
    moments = [F.count("*").alias("n")]
    moments += [F.sum(name).alias(f"s{i}") for i, name in enumerate(FEATURES)]
    moments += [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"q{i}_{j}") for i, j in _PAIRS]
    sums = [c for c in ["n", *(f"s{i}" for i in range(len(FEATURES))), *(f"q{i}_{j}" for i, j in _PAIRS)]]

    middles = levels.groupBy(*_GROUP).agg(*[F.percentile_approx(name, 0.5, 1000).alias(f"c{i}") for i, name in enumerate(FEATURES)])
    start = middles.select(*_GROUP, *[f"c{i}" for i in range(len(FEATURES))],
                           *[F.lit(FLOORS[FEATURES[i]] ** -2 if i == j else 0.0).alias(f"p{i}_{j}") for i, j in _PAIRS])
    estimate = start.checkpoint()
    nearest_first = Window.partitionBy(*_GROUP).orderBy("bin")
    for _ in range(STEPS):
        bins = (
            _with_estimate(levels, estimate.drop("n"))
            .withColumn("bin", F.floor(F.log2(_distance() + 0.01) * 8))
            .groupBy(*_GROUP, "bin").agg(*moments)
            .withColumn("before", F.sum("n").over(nearest_first) - F.col("n"))
            .withColumn("all", F.sum("n").over(Window.partitionBy(*_GROUP)))
        )
        core = bins.filter(F.col("before") < CORE_SHARE * F.col("all")).groupBy(*_GROUP).agg(*[F.sum(c).alias(c) for c in sums])
        estimate = core.mapInPandas(_invert, schema).checkpoint()
    whole = estimate.filter("group_source is null").select(F.col("group_lang").alias("all_lang"), *[F.col(c).alias(f"all_{c}") for c in _ESTIMATE])
    sources = estimate.filter("group_source is not null").join(F.broadcast(whole), F.col("group_lang").eqNullSafe(F.col("all_lang"))).drop("all_lang")
    estimate = sources.mapInPandas(_draw_to_language, schema).drop("n").checkpoint()
    return _with_estimate(vectors, estimate).withColumn("distance", F.sqrt(_distance())).drop(*_ESTIMATE)


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than 50 words or with more than half
    of their words in repeated three-word windows. Other texts are kept unless
    their distance exceeds ``MAX_DISTANCE``. Null or empty texts have zero
    counts and fail; null languages and sources form groups of their own;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    counted = stored(text_statistics(docs), "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumn("base_failed", failed)
    vectors = stored(
        judged.filter(~failed).select("*", F.col("lang").alias("group_lang"), F.coalesce("source", F.lit("")).alias("group_source"), *_features()),
        "text-vectors",
    )
    kept = robust_distances(vectors).select("doc_id", "lang", "source", *STATISTICS, "base_failed", "distance",
                                            (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    rest = judged.filter(F.col("base_failed")).select("doc_id", "lang", "source", *STATISTICS, "base_failed",
                                                      F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return kept.unionByName(rest)


def keep_regular_texts(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    rejected = judge(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return without_ids(docs, rejected)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the ``documents`` table."""
    return judge(documents(spark, data_dir)).drop("lang", "source", "n_upper", "n_marks")
