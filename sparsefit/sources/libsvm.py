"""Sparse-format (LIBSVM) text: parsing, load auditing, quarantine, row ids, loading and export.

A data line reads ``<label> <index>:<value> <index>:<value> …`` with 1-based
indices.  Parsing is written entirely in Spark SQL expressions (no Python UDF):
tokenise on runs of ASCII white space, validate every token with a regular
expression, cast with ``try_cast`` and check ranges, duplicates and finiteness
with higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.functions import BOM, FEATURE_TOKEN, LABEL_TOKEN, WHITESPACE, is_finite
from sparsefit.operators.rowid import ordered_row_number

# Line kinds reported by the load audit.
DATA, BLANK, COMMENT, REJECTED = "data", "blank", "comment", "rejected"

LINE_SCHEMA = "value string"


PARSED_COLUMNS = ("n_tokens", "reason", "kind", "label", "indices", "values")


def _read_text(text: Column) -> Column:
    """Tokens before the first ``#``, and whether the line holds nothing but white space."""
    tokens = F.split(F.substring_index(text, "#", 1), WHITESPACE + "+")
    return F.struct(F.filter(tokens, lambda t: t != F.lit("")).alias("tokens"),
                    text.rlike("^" + WHITESPACE + "*$").alias("blank"))


def _read_tokens(line: Column) -> Column:
    """The label and the (index, value) pair of every further token; null where it isn't a number."""
    features = F.slice(line["tokens"], F.lit(2), F.greatest(F.size(line["tokens"]) - 1, F.lit(0)))
    pairs = F.transform(features, lambda t: F.when(t.rlike(FEATURE_TOKEN), F.struct(
        F.substring_index(t, ":", 1).try_cast("bigint").alias("i"),
        F.substring_index(t, ":", -1).try_cast("double").alias("v"))))
    label = F.try_element_at(line["tokens"], F.lit(1))
    return F.struct(line["tokens"].alias("tokens"), line["blank"].alias("blank"), pairs.alias("pairs"),
                    F.when(label.rlike(LABEL_TOKEN), label.try_cast("double")).alias("label"))


def _judge(line: Column, num_features: int | None) -> Column:
    """Why the line is rejected (null if it isn't), next to what was read from it."""
    tokens, pairs = line["tokens"], line["pairs"]
    below = F.lit(num_features if num_features is not None else 2**63 - 1)
    indices = F.transform(pairs, lambda p: p["i"])
    malformed = lambda: F.try_element_at(F.filter(tokens, lambda t, at: (at > 0) & ~t.rlike(FEATURE_TOKEN)), F.lit(1))
    reason = (F.when(F.size(tokens) == 0, F.lit(None))
               .when(~is_finite(line["label"]), F.concat(F.lit("unparsable label: "), F.try_element_at(tokens, F.lit(1))))
               .when(F.exists(pairs, lambda p: p.isNull()), F.concat(F.lit("malformed feature token: "), malformed()))
               .when(F.exists(indices, lambda i: i.isNull() | ~i.between(F.lit(1), below)),
                     F.lit(f"feature index outside 1..{num_features or 'max'}"))
               .when(F.exists(pairs, lambda p: ~is_finite(p["v"])), F.lit("non-finite feature value"))
               .when(F.size(F.array_distinct(indices)) < F.size(indices), F.lit("feature index given twice")))
    kind = (F.when(F.size(tokens) > 0, F.when(reason.isNull(), F.lit(DATA)).otherwise(F.lit(REJECTED)))
             .when(line["blank"], F.lit(BLANK)).otherwise(F.lit(COMMENT)))
    return F.struct(F.size(tokens).cast("bigint").alias("n_tokens"), reason.alias("reason"), kind.alias("kind"),
                    line["label"].alias("label"), pairs.alias("pairs"))


def _accept(line: Column) -> Column:
    """The parsed columns; label and stored cells only for accepted lines."""
    cells = F.array_sort(F.filter(line["pairs"], lambda p: p["v"] != F.lit(0.0)))
    accepted = lambda value: F.when(line["kind"] == F.lit(DATA), value)
    return F.struct(line["n_tokens"].alias("n_tokens"), line["reason"].alias("reason"), line["kind"].alias("kind"),
                    accepted(line["label"]).alias("label"), accepted(cells).alias("cells"))


def parse_libsvm(df: DataFrame, col: str = "line", num_features: int | None = None) -> DataFrame:
    """Decode a column of sparse-format lines; keeps every input row and adds:

    ``kind`` (data, blank, comment, rejected), ``n_tokens``, ``label``,
    ``indices`` (0-based, ascending, ``array<bigint>``), ``values``
    (``array<double>``, stored cells only: explicit zeros are dropped) and
    ``reason`` (why a line was rejected; null otherwise).

    One leading byte order mark is ignored, everything from the first ``#`` is a
    comment, tokens are separated by runs of ASCII white space.  A line is
    rejected for an unparsable or non-finite label, a token that is not exactly
    ``i:v`` with decimal digits and a finite decimal number, an index outside
    ``1..num_features``, or an index given twice.  A missing line counts as blank.

    Each step maps a one-element array, which binds its result for the next one, and
    ``inline`` keeps filters on the new columns above the parser.  A line is therefore
    tokenised once, whatever a job selects or filters.
    """
    steps = F.array(F.regexp_replace(F.coalesce(F.col(col), F.lit("")), "^" + BOM, ""))
    for step in (_read_text, _read_tokens, lambda line: _judge(line, num_features), _accept):
        steps = F.transform(steps, step)
    kept = [F.col(f"`{c}`") for c in df.columns if c == col or c not in PARSED_COLUMNS]
    return (df.select(*kept, F.inline(steps))
              .withColumns({"indices": F.transform("cells", lambda p: p["i"] - F.lit(1)),
                            "values": F.transform("cells", lambda p: p["v"])}).drop("cells"))


def parsed_lines(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Parse a ``(line_id, file_name, line_no, line, …)`` table; one row per physical line."""
    return parse_libsvm(lines, "line", num_features)


def parse_result(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Rows of parsed, non-skipped lines in the status form: ``status`` ok or rejected."""
    p = parsed_lines(lines, num_features).filter(F.col("kind").isin(DATA, REJECTED))
    return p.select("line_id", F.when(F.col("kind") == DATA, "ok").otherwise("rejected").alias("status"),
                    "label", "indices", "values", "reason")


def line_audit(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Classify every physical line as data, blank, comment or rejected."""
    p = parsed_lines(lines, num_features)
    return p.select("line_id", "file_name", "line_no", "kind",
                    F.when(F.col("kind").isin(DATA, REJECTED), F.col("n_tokens"))
                     .otherwise(F.lit(0)).cast("bigint").alias("tokens"))


def quarantine(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Rejected lines, unchanged, with the reason they were set aside."""
    p = parsed_lines(lines, num_features).filter(F.col("kind") == REJECTED)
    return p.select("line_id", "file_name", "line_no", "line", "reason")


def with_row_id(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Accepted lines numbered 0..n−1 in ascending (file_name, line_no).

    The numbering depends only on the file names and line numbers, never on how
    the files were split or read.  The parsed lines are checkpointed, so the text is
    parsed once for the keys, the labels and the cells together.
    """
    ok = parsed_lines(lines, num_features).filter(F.col("kind") == DATA).checkpoint()
    return ordered_row_number(ok, ["file_name", "line_no"], "row_id")


def load_examples(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """``examples``: ``row_id, label, indices, values`` for every accepted line."""
    return with_row_id(lines, num_features).select("row_id", "label", "indices", "values")


def file_summary(lines: DataFrame, num_features: int | None = None) -> DataFrame:
    """Per file: physical, data, skipped and rejected line counts, row-id range and stored cells."""
    p = parsed_lines(lines, num_features)
    ids = with_row_id(lines, num_features).select("file_name", "line_no", "row_id")
    p = p.join(ids, ["file_name", "line_no"], "left")
    is_data = F.col("kind") == DATA
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_data, 1)).alias("data_rows"),
        F.count(F.when(F.col("kind").isin(BLANK, COMMENT), 1)).alias("skipped"),
        F.count(F.when(F.col("kind") == REJECTED, 1)).alias("rejected"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.coalesce(F.sum(F.when(is_data, F.size("indices"))), F.lit(0)).cast("bigint").alias("cells"),
        F.max("received_at").alias("received_at"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read sparse-format text files as ``(line_id, file_name, line_no, line)``.

    The text is read with an explicit one-string-column schema, and only a line feed
    ends a line, so a carriage return inside one stays in it.  Line numbers
    come from each input split's row count: lines get increasing ids inside a
    split, the splits of one file are ordered by their byte offset, and a prefix
    sum over the (small) split table turns that into 1-based line numbers that
    do not depend on how the files were split.
    """
    from pyspark.sql import Window

    raw = (spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path)
                .select(F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_split"),
                        F.monotonically_increasing_id().alias("_mono")))
    splits = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "_split", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = (raw.join(F.broadcast(splits), ["file_name", "_split"])
              .withColumn("line_no", F.col("_offset") + F.col("_mono") - F.col("_first") + 1))
    return out.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Load sparse-format text files below ``path`` as examples, numbered by file name and line.

    Rejected lines are left out; :func:`quarantine` over :func:`read_text_lines` lists them.
    """
    return load_examples(read_text_lines(spark, path), num_features)


def to_libsvm_line(label: Column, indices: Column, values: Column) -> Column:
    """Render one example as a sparse-format line with 1-based indices.

    Numbers are written with Java's shortest round-tripping decimal form, so the
    line parses back to exactly the same doubles.
    """
    toks = F.transform(F.arrays_zip(indices.alias("i"), values.alias("v")),
                       lambda p: F.concat((p["i"] + F.lit(1)).cast("string"), F.lit(":"), p["v"].cast("string")))
    return F.concat_ws(" ", label.cast("string"), toks)


def export_libsvm(examples: DataFrame, path: str, key: str = "example_id") -> DataFrame:
    """Write ``examples`` (``key, label, indices, values``) as text, one line per example in key order.

    Returns the ``key, line`` DataFrame that was written.
    """
    out = examples.select(key, to_libsvm_line(F.col("label"), F.col("indices"), F.col("values")).alias("line"))
    out.orderBy(key).select("line").write.mode("error").text(path)
    return out
