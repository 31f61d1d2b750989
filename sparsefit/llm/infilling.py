"""Fill-in-the-middle training texts: a document's middle part moves to its end.

Texts stay UTF-8 bytes. Only the characters of several bytes are indexed, so that cuts counted
in characters and in bytes convert into each other, and plain ASCII text costs nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, whole_text
from sparsefit.llm.words import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Per cent of documents that are rearranged, and of those, per cent that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
WHITE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
CUTS = "struct<n: long, prefix_bytes: long, middle_bytes: long, prefix_chars: long, middle_chars: long>"


class WideCharacters:
    """Where characters of several bytes stand in a UTF-8 text, and how many bytes they add."""

    def __init__(self, data: np.ndarray):
        self.first_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.first_byte]
        self.added = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.first_byte - self.added[:-1]

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        return cuts - self.added[np.searchsorted(self.first_byte, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        return cuts + self.added[np.searchsorted(self.character, cuts)]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """End bytes of all words, each with the white space before it; white space that ends a text is a word too."""
    white = WHITE[data]
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~white[:-1] & white[1:]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray, by_words: bool = True) -> pa.StructArray:
    """Cut each text after ``first`` and ``second`` units, both taken modulo the units' number plus one.

    Units are words or characters. Returns their number and the lengths of the part before the
    earlier cut and of the part between the cuts.
    """
    found = []
    for row, end, data, offsets in text_slices(texts):
        wide = WideCharacters(data)
        ends = word_ends(data, offsets) if by_words else None
        before = np.searchsorted(ends, offsets, "right") if by_words else wide.to_characters(offsets)
        n = np.diff(before)
        units = np.sort([first[row:end] % (n + 1), second[row:end] % (n + 1)], axis=0)
        if by_words:
            places = np.concatenate([[0], ends])[before[:-1] + units]
            cuts = np.where(units > 0, places, offsets[:-1])
        else:
            cuts = wide.to_bytes(before[:-1] + units)
        cuts = np.vstack([offsets[:-1], cuts])
        found.append(np.vstack([n, np.diff(cuts, axis=0), np.diff(wide.to_characters(cuts), axis=0)]))
    columns = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
    names = ["n", "prefix_bytes", "middle_bytes", "prefix_chars", "middle_chars"]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def fill_in_middle(docs: DataFrame, by_words: bool = True, seed: int = SEED, rearranged: int = REARRANGED,
                   suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Each document's training text, with the form that it has.

    ``plain`` texts are as before; ``psm`` ones hold prefix, suffix and middle in this order,
    ``spm`` ones suffix, prefix and middle, each part after its mark. A text that holds a mark
    itself stays plain, as does an empty or missing one. Seed and ``doc_id`` alone decide on form and
    cuts, so repeated rows are treated alike; a missing id counts as an empty one.

    Returns ``doc_id``, ``n`` (the text's words or characters), ``form``, ``prefix_chars``,
    ``middle_chars`` (both missing for plain texts) and ``output``. Other columns are not read.
    """
    @F.arrow_udf(CUTS)
    def cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return cut_texts(text, first.to_numpy(), second.to_numpy(), by_words)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long")
    text = whole_text()
    holds_mark = F.greatest(*[F.instr(text, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]) > 0
    form = (F.when((text == "") | holds_mark | (number(2) % 100 >= rearranged), "plain")
            .when(number(3) % 100 < suffix_first, "spm").otherwise("psm"))
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), cuts(text, number(0), number(1)).alias("cut"))
    part = lambda start, length: F.substring(F.col("text").cast("binary"), start + 1, length).cast("string")
    prefix, middle = F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    head, body, tail = part(F.lit(0), prefix), part(prefix, middle), part(prefix + middle, F.octet_length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), head, F.lit(SUFFIX), tail, F.lit(MIDDLE), body))
              .otherwise(F.concat(F.lit(SUFFIX), tail, F.lit(PREFIX), head, F.lit(MIDDLE), body)))
    moved = lambda name: F.when(F.col("form") != "plain", F.col(f"cut.{name}")).alias(name)
    return cut.select("doc_id", "cut.n", "form", moved("prefix_chars"), moved("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that a training text of this form was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def document_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's training text and of the text restored from it."""
    made = fill_in_middle(read(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
