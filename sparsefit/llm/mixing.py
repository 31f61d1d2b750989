"""Document rates that bring a corpus to target shares of domains."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, whole_text
from sparsefit.llm.token_counts import model_bytes, token_count

#: Shares of all tokens that texts of quality 0 and 1 should have.
QUALITY_TARGETS = (0.15, 0.85)
TOLERANCE = 1e-3
MOST_PASSES = 40
SIGNS = ("[^A-Z]+", "[^0-9]+", "[^!-/:-@\\[-`{-~]+", "[^|]+", r"\S+")


FEATURES = [f"_feature{i}" for i in range(len(SIGNS) + 2)]


def text_features() -> list[Column]:
    """What tells domains of texts apart without reading them: kinds of characters, word lengths, repetition."""
    text, words = whole_text(), F.split(whole_text(), " ")
    length = F.greatest(F.length(text), F.lit(1))
    shares = [F.length(F.regexp_replace(text, sign, "")) / length for sign in SIGNS]
    return [*shares, F.size(F.array_distinct(words)) / F.size(words), F.log1p(F.size(words).cast("double"))]


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with a column for each feature, ``_tokens`` (of the model that encodes them) and ``_draw``, from 0 to 1."""
    draw = F.pmod(F.xxhash64("doc_id", whole_text()), F.lit(1 << 20)) / (1 << 20)
    return docs.withColumns(dict(zip(FEATURES, text_features(), strict=True)) | {
        "_tokens": token_count(whole_text(), model_bytes()).cast("double"), "_draw": draw})


def domain_classifier(features: DataFrame, labelled: DataFrame, domains: int) -> Callable[[DataFrame], DataFrame]:
    """Learn domains from a labelled table (``doc_id``, ``domain`` from 0 to ``domains`` - 1).

    Returns a function that adds each row's domain probabilities as ``_share``. Where fewer
    than two domains are labelled, every row gets the labelled shares, or equal ones.
    """
    known = features.join(labelled.where(F.col("domain").between(0, domains - 1)).dropDuplicates(["doc_id"]), "doc_id")
    counts = {row["domain"]: row["count"] for row in known.groupBy("domain").count().collect()}
    if len(counts) < 2:
        share = [float(counts.get(d, 0) > 0) if counts else 1 / domains for d in range(domains)]
        return lambda rows: rows.withColumn("_share", F.array(*map(F.lit, share)))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="_vector").transform
    model = LogisticRegression(featuresCol="_vector", labelCol="domain", family="multinomial", maxIter=60, regParam=1e-4).fit(
        assemble(known.withColumn("domain", F.col("domain").cast("double"))))
    model.setProbabilityCol("_probability").setRawPredictionCol("").setPredictionCol("")
    present = model.numClasses

    def classify(rows: DataFrame) -> DataFrame:
        share = vector_to_array("_probability")
        share = F.concat(share, F.array_repeat(F.lit(0.0), domains - present)) if present < domains else share
        return model.transform(assemble(rows)).withColumn("_share", share).drop("_probability", "_vector")

    return classify


def rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after the given gradient steps: each moves it along its domain shares, never under ``least``."""
    start = F.lit(max(1.0, least))
    if not steps:
        return start
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    along = lambda move: sum((F.col("_share")[i] * move[i] for i in range(len(steps[0]))), F.lit(0.0))
    return F.aggregate(moves, start, lambda r, move: F.greatest(F.lit(float(least)), r - along(move)))


def fit_rates(rows: DataFrame, targets: tuple[float, ...], least: float = 0.0) -> Column:
    """Fit document rates so that the expected tokens of each domain meet the target shares.

    ``rows`` has ``_share`` and ``_tokens``. Projected gradient descent on the squared distance
    from the target totals: each pass adds up the domains' expected tokens on the cluster,
    and only these few sums come back. A rate depends on a document's domain shares alone. The
    corpus keeps its size, or grows where ``least`` doesn't allow domains to shrink.
    """
    domains = range(len(targets))
    share = [F.col("_share")[i] for i in domains]
    sums = lambda *columns: np.array([x or 0.0 for x in rows.agg(*[F.sum(F.col("_tokens") * c) for c in columns]).first()])
    pairs = sums(*[a * b for a in share for b in share], *share)
    gram, now = pairs[:-len(targets)].reshape(len(targets), -1), pairs[-len(targets):]
    wanted = np.array(targets) / sum(targets)
    total = max([now.sum(), *(now / np.maximum(wanted, 1e-9) if least >= 1 else [])])
    inverse = np.linalg.pinv(gram, rcond=1e-9)
    steps: list[np.ndarray] = []
    while total and np.abs(now - total * wanted).max() > TOLERANCE * total and len(steps) < MOST_PASSES:
        steps.append(inverse @ (now - total * wanted))
        now = sums(*[rate(steps, least) * s for s in share])
    return rate(steps, least)


def fit_mixing(docs: DataFrame, labelled: DataFrame, targets: tuple[float, ...],
               least: float = 0.0) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Measure every text once and fit the documents' rates to ``targets``.

    Returns the measured documents (without their texts), and a function that adds to these, or
    to any ``with_features``, ``_share``, ``_rate`` and ``_copies``, the whole number of times to
    read each row. A rate's fraction is drawn by a hash of id and text, so that equal runs give
    equal corpora. A missing text counts as empty; rows without an id are mixed too, but teach
    no domain.
    """
    measured = with_features(docs).select("doc_id", *FEATURES, "_tokens", "_draw").checkpoint()
    classify = domain_classifier(measured, labelled, len(targets))
    fitted = fit_rates(classify(measured), targets, least)

    def add_rates(rows: DataFrame) -> DataFrame:
        once_more = (F.col("_draw") < F.col("_rate") % 1).cast("int")
        return (classify(rows).withColumn("_rate", fitted)
                .withColumn("_copies", (F.floor("_rate") + once_more).cast("int")).drop(*FEATURES, "_draw"))

    return measured, add_rates


def mix(docs: DataFrame, labelled: DataFrame, targets: tuple[float, ...], least: float = 0.0) -> DataFrame:
    """The documents, each as often as its rate says. With ``least`` = 1 every document stays."""
    _, add_rates = fit_mixing(docs, labelled, targets, least)
    return (add_rates(with_features(docs)).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that good texts reach their target share of tokens."""
    measured, add_rates = fit_mixing(read(spark, data_dir, "documents"), quality_labels(spark, data_dir), QUALITY_TARGETS)
    return add_rates(measured).select(
        "doc_id", F.col("_tokens").cast("long").alias("n_tokens"), F.col("_share")[1].alias("good_share"),
        F.col("_rate").alias("rate"), F.col("_copies").alias("copies"))
