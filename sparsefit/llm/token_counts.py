"""Token counts of documents, from the piece counts of their distinct pre-tokens."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, whole_text

MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SPACE = "▁"  # what a space becomes before the text is cut into pieces
#: A run of spaces and what follows up to the next space. No piece of the vocabulary
#: holds a space after another character, so no token crosses from one into the next.
PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Texts in which a space doesn't stand between two words, or that hold the space sign themselves.
SPACE_RUNS = f"^$|^ | $|  |{SPACE}"
KEPT_PRE_TOKENS = 500_000
#: Text that is cut into words at once; the words take many times its memory.
SLICE_BYTES = 6 << 20


def model_bytes(path: str | None = None) -> bytes:
    """The SentencePiece model's content, read once where the job is started."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens, each beginning with a space sign; none for an empty text."""
    return PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else []


class PieceCounts(dict):
    """Pre-token -> number of pieces; each distinct pre-token is cut once per worker.

    Only a bounded number is remembered. Those forgotten are cut again when they return.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cut = pieces.encode
        names = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("this vocabulary has pieces that run across a space; its pre-tokens can't be counted apart")

    def total(self, text: str) -> int:
        frequencies = Counter(pre_tokens(text))
        new = [word for word in frequencies if word not in self]
        if len(self) + len(new) > KEPT_PRE_TOKENS:
            self.clear()
            new = list(frequencies)
        if new:
            # The model puts the first space sign back itself, and leaves out one that stands alone.
            ids = self.cut([word[1:] for word in new], num_threads=1)
            self.update((word, max(len(pieces), 1)) for word, pieces in zip(new, ids, strict=True))
        return sum(self[word] * n for word, n in frequencies.items())

    def totals(self, texts: pa.Array) -> np.ndarray:
        """Number of pieces of each text, a slice of the column at a time."""
        rows = max(len(texts) * SLICE_BYTES // max(texts.nbytes, 1), 1)
        return np.concatenate([np.empty(0, np.int64), *[self.slice_totals(texts[first:first + rows]) for first in range(0, len(texts), rows)]])

    def slice_totals(self, texts: pa.Array) -> np.ndarray:
        """Number of pieces of each text. Where single spaces part the words, the whole slice is cut at once."""
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = [SPACE + word for word in coded.dictionary.to_pylist()]
        new = [word for word in distinct if word not in self and SPACE not in word[1:]]
        known = dict(zip(new, (max(len(ids), 1) for ids in self.cut([word[1:] for word in new], num_threads=1)), strict=True))
        pieces = np.array([known.get(word) or self.get(word, 0) for word in distinct], np.int64)
        if len(self) + len(known) > KEPT_PRE_TOKENS:
            self.clear()
        self.update(islice(known.items(), KEPT_PRE_TOKENS))
        ends = np.concatenate([[0], np.cumsum(pieces[coded.indices.to_numpy()])])
        counts = np.diff(ends[np.cumsum([0, *pc.list_value_length(words).to_numpy()])])
        for row in np.flatnonzero(pc.match_substring_regex(texts, SPACE_RUNS).to_numpy(zero_copy_only=False)):
            counts[row] = self.total(texts[row].as_py())
        return counts


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of a text, without begin, end or other special tokens."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = PieceCounts(model)
        for texts in batches:
            yield pa.array(counts.totals(texts), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    A missing text counts as empty and has no tokens. Repeated rows are counted each, and
    other columns are not read.
    """
    text = whole_text()
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, model).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which of them exceed the model's context."""
    return count_tokens(read(spark, data_dir, "documents"), model_bytes())
