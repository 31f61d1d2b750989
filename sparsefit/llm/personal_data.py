"""Personal data in documents: known formats, and identifiers found by the words they follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.spans import count_kind, find_spans, named, overlaps, written
from sparsefit.llm.tables import read, totals, whole_text

# Possessive repeats and the look-behind keep a search linear in long runs of one kind of character.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Other numbers of seven or more digits, grouped or not, that stand by themselves.
NUMBER = r"(?<![0-9A-Za-z.+/-])[0-9](?:[\x20./-]?[0-9]){6,}+(?![0-9A-Za-z])"
BYTE = "^0*(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
KINDS = ("email", "ip", "card", "phone")
PASSES = 3
CONFIDENCE = 0.8
LEAST_SUPPORT = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def known_identifiers(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment cards and international phone numbers."""
    ips = F.filter(find_spans(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(BYTE)))
    cards = F.filter(find_spans(text, CARD), lambda s: F.call_function("luhn_check", _digits(s["value"])))
    phones = F.filter(find_spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15))
    found = (find_spans(text, EMAIL), ips, cards, phones)
    return F.concat(*[F.array_sort(named(spans, kind, i)) for i, (kind, spans) in enumerate(zip(KINDS, found, strict=True))])


def trusted_numbers(mentions: DataFrame, passes: int = PASSES, confidence: float = CONFIDENCE,
                    least_support: int = LEAST_SUPPORT) -> DataFrame:
    """Learn which numbers are identifiers from the words that introduce known ones.

    ``mentions`` has ``number`` (a hash of the digits), ``seed`` (whether it is a known
    identifier) and ``before`` (the text in front). The last word, and the last two words,
    before a mention are its patterns. Each pass trusts a pattern as far as the different
    numbers that follow it are trusted, given ``least_support`` trusted ones, and then a number
    as far as its best pattern. Returns ``number`` and ``trust`` of the numbers found this way.
    """
    words = F.regexp_extract_all(F.lower("before"), F.lit(r"\S+"), F.lit(0))
    patterns = F.array(F.element_at(F.slice(F.reverse(words), 1, 1), 1), F.array_join(F.slice(F.reverse(words), 1, 2), " "))
    links = (mentions.where(F.size(words) > 0).select("number", "seed", F.explode(F.array_distinct(patterns)).alias("pattern"))
             .groupBy("pattern", "number").agg(F.max("seed").alias("seed")).checkpoint())
    trust = links.withColumn("trust", F.col("seed").cast("double"))
    for _ in range(passes):
        strength = totals(trust, "pattern", F.avg("trust").alias("strength"),
                          F.count_if(F.col("trust") >= confidence).alias("support"))
        numbers = totals(links.join(strength.where(F.col("support") >= least_support), "pattern"), "number",
                         F.max("strength").alias("trust"))
        trust = links.join(numbers, "number", "left").withColumn(
            "trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))))
    return numbers.where(F.col("trust") >= confidence)


def find_personal_data(docs: DataFrame, **learning: float) -> DataFrame:
    """Find personal data in every document.

    Known formats are always reported. Further numbers of seven or more digits are added, as
    kind ``number``, where they follow words that mostly introduce known identifiers (see
    ``trusted_numbers``, which takes ``learning``).

    Returns a row for each row of ``docs``: ``doc_id``, ``known`` and ``added`` (arrays of
    spans by kind, then start). A missing text counts as empty; other columns are not read.
    """
    text = whole_text()
    found = (docs.select("doc_id", known_identifiers(text).alias("known"),
                         named(find_spans(text, NUMBER), "number", len(KINDS)).alias("others"))
             .withColumn("others", F.filter("others", lambda s: ~overlaps(F.col("known"), s)))
             .withColumn("row", F.monotonically_increasing_id())
             .checkpoint())
    mentions = (found.select("row", F.explode(F.concat("known", "others")).alias("span"))
                .select("row", "span", F.sha2(F.lower("span.value"), 256).alias("number"),
                        (F.col("span.kind") != "number").alias("seed"), F.col("span.before").alias("before")))
    added = (mentions.where(~F.col("seed")).join(trusted_numbers(mentions, **learning), "number")
             .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("added")))
    return found.join(added, "row", "left").select(
        "doc_id", "known", F.coalesce("added", F.expr("filter(known, s -> false)")).alias("added"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, a digest of the known spans, and all spans."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    counts = [count_kind("known", kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                        written(F.concat("known", "added")).alias("spans"))
