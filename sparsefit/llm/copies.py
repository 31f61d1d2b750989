"""Exact copies of texts, found with a Bloom filter so that unique texts never shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, totals, whole_text

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 30
BITMAP_BITS = 8 * 4096  # what one value of Spark's bitmap functions holds


def text_digest(column: str = "text") -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex; a missing text counts as empty."""
    return F.sha2(whole_text(column), 256)


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)) + 1


def repeat_filter(keys: DataFrame, key: str, least: int = 2) -> tuple[DataFrame, int]:
    """First pass: a Bloom filter of the slots that ``least`` or more rows' keys fall into.

    Returns one row per 4 KB piece of the filter (``_piece``, ``_bits``) and the number of
    slots. Slots grow with the rows up to 128 MB of filter, which bounds what is broadcast.
    Beyond that the filter fills up: more rows take the second pass, and none is missed.
    """
    slots = min(max(keys.count(), 1) * BITS_PER_ROW, MAX_FILTER_BITS)
    taken = (keys.groupBy(_slot(F.col(key), slots).alias("slot")).agg(F.count("*").alias("rows"))
             .where(F.col("rows") >= least))
    pieces = (taken.groupBy(F.bitmap_bucket_number("slot").alias("_piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")))
    return pieces, slots


def split_by_filter(rows: DataFrame, key: str, pieces: DataFrame, slots: int) -> tuple[DataFrame, DataFrame]:
    """Second pass: the rows whose key may occur again, and those whose key is surely unique."""
    slot = _slot(F.col(key), slots)
    bit = F.bitmap_bit_position(F.col("_slot"))
    byte = F.col("_bits").substr((bit / 8).cast("int") + 1, F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (bit % 8).cast("int")) == 1
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    marked = (rows.select(whole.alias("_in"), slot.alias("_slot"), F.bitmap_bucket_number(slot).alias("_piece"))
              .join(F.broadcast(pieces), "_piece", "left")
              .withColumn("_again", F.coalesce(is_set, F.lit(False))))
    return marked.where("_again").select("_in.*"), marked.where("NOT _again").select("_in.*")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say of every row which row of its group of equal texts stays.

    Texts are equal when they are identical; a missing text equals an empty one. The largest
    id of a group stays (a missing id only where the group has no other). Rows that repeat
    both id and text are all marked alike and all count in ``group_size``. Other columns are
    not read. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    keys = docs.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("text_sha256")).checkpoint()
    maybe, unique = split_by_filter(keys, "text_sha256", *repeat_filter(keys, "text_sha256"))
    groups = totals(maybe, "text_sha256", F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    marked = maybe.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return marked.unionByName(unique.select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256"))


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without further copies of a text: of equal texts the row with the largest id.

    Returns whole rows with the columns of ``docs``. Exactly one row of each group stays, also
    where rows repeat their id or have none. Unique texts pass without a shuffle.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(text_digest(text_col).alias("digest"), F.col(id_col).alias("id"), row.alias("row"))
    maybe, unique = split_by_filter(keyed, "digest", *repeat_filter(keyed.select("digest"), "digest"))
    stay = maybe.groupBy("digest").agg(F.max_by("row", F.struct(F.col("id").isNotNull(), "id")).alias("row"))
    return unique.select("row.*").unionByName(stay.select("row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of identical texts."""
    return mark_copies(read(spark, data_dir, "documents"))
