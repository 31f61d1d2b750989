"""Secrets in documents, told apart from published examples by how many owners share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.spans import count_kind, find_spans, named, overlaps, written
from sparsefit.llm.tables import read, totals, whole_text

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "(?<![0-9a-f])[0-9a-f]{24,}+"
#: Any other long run of letters mixed with digits, as keys of unknown services look.
MIXED_KEY = ("(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
             "[A-Za-z0-9+/_=-]{20,}+")


def known_secrets(text: Column) -> Column:
    """Spans of assignments of 6 or more characters, access keys of 20 or more and hex keys of 24 or more."""
    assigned = F.filter(find_spans(text, ASSIGNMENT),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 6)
    return F.array_sort(F.concat(named(assigned, "assign", 0), named(find_spans(text, ACCESS_KEY), "access", 1),
                                 named(find_spans(text, HEX_KEY), "hex", 2)))


def ownership(candidates: DataFrame) -> DataFrame:
    """In how many repositories, of how many owners, each secret occurs.

    ``candidates`` has ``secret`` (a hash), ``owner`` and ``repository``; a repository belongs
    to one owner. Copies are removed before counting, so a secret that is in every
    repository costs each task one row for each of them at most.
    """
    places = candidates.select("secret", "owner", "repository").distinct()
    by_owner = places.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return totals(by_owner, "secret", F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))


def scan_secrets(docs: DataFrame, owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """Find secrets in every document and say which are likely live.

    A secret that one owner alone has looks live, in however many repositories; one that
    several owners have is a copied example. Known kinds of secret are always reported.
    Other long keys are added, as kind ``live``, only where they look live.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``,
    ``known`` and ``added`` (arrays of spans), ``n_live``, ``n_shared`` (secrets of either
    standing), and ``repositories``: for each span of both arrays, in the text's order, how many
    repositories have its secret. A missing text counts as empty, and a missing owner or repository as one of its own.
    """
    text = whole_text()
    known = known_secrets(text)
    found = (docs.select("doc_id", F.col(owner_col).alias("owner"), F.col(repository_col).alias("repository"),
                         known.alias("known"), named(find_spans(text, MIXED_KEY), "live", 3).alias("others"))
             .withColumn("others", F.filter("others", lambda s: ~overlaps(F.col("known"), s)))
             .withColumn("row", F.monotonically_increasing_id())
             .checkpoint())
    value = F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", ASSIGNMENT, 2)).otherwise(F.col("span.value"))
    candidates = (found.select("row", "owner", "repository", F.explode(F.concat("known", "others")).alias("span"))
                  .withColumn("secret", F.sha2(value, 256)))
    reported = F.when(F.col("live") | (F.col("span.kind") != "live"), F.struct("span", "repositories"))
    judged = (candidates.join(ownership(candidates), "secret").withColumn("live", F.col("owners") == 1)
              .groupBy("row").agg(
                  F.array_sort(F.collect_list(F.when(F.col("live") & (F.col("span.kind") == "live"), F.col("span")))).alias("added"),
                  F.count_distinct(F.when(F.col("live"), F.col("secret"))).alias("n_live"),
                  F.count_distinct(F.when(~F.col("live"), F.col("secret"))).alias("n_shared"),
                  F.array_sort(F.collect_list(reported))["repositories"].alias("repositories")))
    return found.join(judged, "row", "left").select(
        "doc_id", *[count_kind("known", kind) for kind in ("assign", "access", "hex")], "known",
        F.coalesce("added", F.expr("filter(known, s -> false)")).alias("added"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
        F.coalesce("repositories", F.array().cast("array<long>")).alias("repositories"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of the known spans, and all spans."""
    found = scan_secrets(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("known", "added"))).alias("spans"), "n_live", "n_shared", "repositories")
