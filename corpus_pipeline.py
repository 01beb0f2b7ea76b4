"""From raw documents to a sampled training corpus, in five stages.

Every stage takes the documents that the one before kept and is written as
Parquet. A run with a name that was stopped goes on after its last finished stage. All but the
last return the columns of ``documents``; the last adds sampling rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import benchmark_leaks, domain_mix, ngram_join, personal_data, quality_outliers
from slotwise.llm.storage import documents, shared_folder, without_ids
from slotwise.session import shared_dir
from slotwise.sources.sinks import is_committed


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_outliers.keep_regular_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies (80 per cent of five-word n-grams)."""
    groups = ngram_join.similar_groups(docs, size=5, percent=80)
    return without_ids(docs, groups.filter("component_id <> doc_id").select("doc_id").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return benchmark_leaks.without_leaks(docs, documents(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal data masked in their texts, and ``n_chars`` to match."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Domain posteriors and sampling rates of the documents, for the domains of the ``labels`` table."""
    return domain_mix.mix_to_targets(docs, domain_mix.quality_domains(documents(spark, sf_dir, "labels")))


STAGES = [
    ("quality rules", drop_outliers),
    ("n-gram join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("domain mix", mix_domains),
]


def run(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read again.

    Give a run a ``name`` to be able to continue it: a later call with the same
    name and input reads the stages that are finished and computes the others.
    """
    docs = documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        step = stage_name.replace(" ", "-")
        folder = f"{shared_dir(spark)}/corpus-{name}/{step}" if name else shared_folder(spark, step)
        if not (name and is_committed(spark, folder)):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
