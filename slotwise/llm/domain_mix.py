"""Sampling rates that bring a corpus to target domain shares.

A classifier learned from a labelled table gives every document a posterior over
domains, so a document can belong to several in part. Rates are
then fitted by projected-gradient least squares: non-negative, as close to 1 as
the targets allow, and such that the expected tokens of each domain meet its
target. One gradient step is one aggregation over the documents; the driver
only sees sums per domain. Every document is scored within its own row, by
Spark's vectorizer and logistic regression and built-in column functions.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.storage import documents, stored

#: Share of all sampled tokens that each domain should have.
TARGETS = {"clean": 0.93, "low_quality": 0.04, "toxic": 0.03}
#: Labelled texts that the classifier is learned from, at most.
TRAINING_ROWS = 10_000
#: Standard deviations by which a word's count in some domain must differ from the
#: expected one for the classifier to use the word.
MIN_EXCESS = 4.0
#: What parts the words of a text. Other signs stay in words, as they tell much about a text.
BETWEEN_WORDS = "[ \\t\\n\\x0B\\f\\r.,;:\"()]+"
FIGURES = ["variety", "word_length", "text_length"]
PENALTY, FITTING_STEPS = 0.003, 30
#: Gradient steps stop at this relative gap to the targets, or after ``MAX_STEPS``.
TOLERANCE, MAX_STEPS = 1e-4, 30


def _described(docs: DataFrame, *names: str) -> DataFrame:
    """``names``, ``n_tokens`` (words), the distinct lower-case ``words``, and ``FIGURES`` of the text's style."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(*names, F.length(text).alias("length"), F.split(F.lower(text), BETWEEN_WORDS).alias("all"))
    first_empty = (F.get("all", F.lit(0)) == "").cast("int")
    last_empty = ((F.size("all") > 1) & (F.element_at("all", -1) == "")).cast("int")
    n_words = (F.size("all") - first_empty - last_empty).cast("long")
    counted = split.select(*names, "length", n_words.alias("n_tokens"), F.array_distinct("all").alias("words"))
    n_tokens = F.greatest("n_tokens", F.lit(1))
    figures = [F.size("words") / n_tokens, F.log1p(F.col("length") / n_tokens), F.log1p("n_tokens")]
    return counted.select(*names, "n_tokens", "words", *[figure.alias(name) for name, figure in zip(FIGURES, figures)])


def _telling_words(sample: DataFrame, sizes: list[int]) -> list[str]:
    """The words of the training texts that some domain has clearly more or less often than the others."""
    own = [F.sum((F.col("label") == k).cast("double")).alias(f"n{k}") for k in range(len(sizes))]
    counts = sample.select("label", F.explode("words").alias("word")).filter("word <> ''").groupBy("word").agg(F.count("*").alias("texts"), *own)
    usual = [size / sum(sizes) for size in sizes]
    excess = [F.abs(F.col(f"n{k}") - F.col("texts") * u) / F.sqrt(F.col("texts") * u * (1 - u) + 1) for k, u in enumerate(usual)]
    return [row["word"] for row in counts.filter(F.greatest(*excess, F.lit(0.0)) >= MIN_EXCESS).select("word").orderBy("word").collect()]


def learn_domains(docs: DataFrame, labelled: DataFrame, targets: list[str]) -> tuple[list[str], Callable[[DataFrame], DataFrame]]:
    """The domains that labelled documents have, and a function that adds their posterior to described documents as ``posterior``.

    Without any labelled document all of ``targets`` are as likely.
    """
    chosen = labelled.filter(F.col("domain").isin(targets)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    sample = stored(_described(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "domain"), "mix-sample")
    counts = {row["domain"]: row["count"] for row in sample.groupBy("domain").count().collect()}
    domains = [d for d in targets if d in counts] or targets
    if len(counts) < 2:
        return domains, lambda described: described.withColumn("posterior", F.array(*[F.lit(1.0 / len(domains))] * len(domains)))

    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = sample.withColumn("label", label.cast("double"))
    words = CountVectorizerModel.from_vocabulary(_telling_words(sample, [counts[d] for d in domains]) or [""], inputCol="words", outputCol="known")
    features = VectorAssembler(inputCols=["known", *FIGURES], outputCol="features")
    fitted = LogisticRegression(family="multinomial", regParam=PENALTY, maxIter=FITTING_STEPS).fit(
        # The sample is bounded, so one task can hold it, and each fitting step is then short.
        features.transform(words.transform(sample)).select("label", "features").coalesce(1)
    )

    def score(described: DataFrame) -> DataFrame:
        return fitted.transform(features.transform(words.transform(described))).withColumn("posterior", vector_to_array("probability"))

    return domains, score


def _rate(steps: list[list[float]], k: int) -> Column:
    """The rate after the given gradient steps, each cut off at zero."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*[F.array(*map(F.lit, step)) for step in steps])

    def step(rate: Column, move: Column) -> Column:
        change = sum((F.col(f"p{d}") * move[d] for d in range(1, k)), F.col("p0") * move[0])
        return F.greatest(F.lit(0.0), rate - change)

    return F.aggregate(moves, F.lit(1.0), step)


def fit_rates(members: DataFrame, shares: list[float]) -> Column:
    """The sampling rate as a column of ``members`` that brings expected domain tokens to ``shares`` of the present total.

    Steps are scaled by the inverse of the domains' overlap in the documents that
    still have a rate above zero, so a handful of steps is enough.
    """
    k = len(shares)
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    total = float(members.agg(F.sum("n_tokens")).first()[0] or 0)
    steps: list[list[float]] = []
    while total:
        mass = lambda d: F.col("n_tokens") * F.col(f"p{d}")
        now = members.withColumn("rate", _rate(steps, k)).agg(
            *[F.sum(mass(d) * F.col("rate")).alias(f"t{d}") for d in range(k)],
            *[F.sum(F.when(F.col("rate") > 0, mass(a) * F.col(f"p{b}")).otherwise(0.0)).alias(f"g{a}_{b}") for a, b in pairs],
        ).first()
        gap = np.array([now[f"t{d}"] / total - shares[d] for d in range(k)])
        if np.abs(gap).max() <= TOLERANCE:
            break
        if len(steps) == MAX_STEPS:
            warnings.warn(f"the expected domain shares miss their targets by {gap.round(4).tolist()}", stacklevel=2)
            break
        overlap = np.zeros((k, k))
        for a, b in pairs:
            overlap[a, b] += now[f"g{a}_{b}"] / total
            overlap[b, a] = overlap[a, b]
        # Where documents do not differ between domains no step can help, and the least-squares step is zero.
        step = np.linalg.lstsq(overlap, gap, rcond=1e-9)[0]
        if np.abs(step).max() <= 1e-9:
            warnings.warn(f"no rates reach the targets; the expected domain shares miss them by {gap.round(4).tolist()}", stacklevel=2)
            break
        steps.append(step.tolist())
    return _rate(steps, k)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """``doc_id, n_tokens, domains, rate`` for every document.

    ``labelled`` has ``doc_id`` and ``domain``; ``domains`` maps each domain to
    the document's posterior; ``rate`` says how many times to sample the
    document on average. Targets are shares and need not sum to 1. Domains that
    no labelled document has are left out and the others keep their ratio;
    without any labelled document every domain is as likely and all rates are 1.
    Repeated rows of an id are one document; null and empty texts have no
    tokens. Texts of any length are read whole. A warning says by how much the
    targets are missed if no rates can meet them.
    """
    domains, score = learn_domains(docs, labelled.select("doc_id", "domain").dropDuplicates(["doc_id"]), list(targets))
    whole = sum(targets[d] for d in domains)
    scored = score(_described(docs, "doc_id")).select("doc_id", "n_tokens", *[F.col("posterior")[k].alias(f"p{k}") for k in range(len(domains))])
    members = stored(scored.dropDuplicates(["doc_id"]), "mix-members")
    rate = fit_rates(members, [targets[d] / whole for d in domains])
    posterior = F.create_map(*[part for k, d in enumerate(domains) for part in (F.lit(d), F.col(f"p{k}"))])
    return members.select("doc_id", "n_tokens", posterior.alias("domains"), rate.alias("rate"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from the 0/1 columns ``quality`` and ``toxic``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).filter("domain is not null")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates of ``documents`` for the domains that ``labels`` defines."""
    return mix_to_targets(documents(spark, data_dir), quality_domains(documents(spark, data_dir, "labels")))
