"""SentencePiece encoding and decoding as shortest paths through a weighted transducer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsefit.llm.tables import read, whole_text
from sparsefit.llm.token_counts import SPACE, model_bytes, pre_tokens

KEPT_PATHS = 150_000  # pre-tokens that a worker remembers
KEPT_WEIGHTS = 1_000_000  # pairs of pieces that it remembers
LONG_WORD = 64  # longer ones aren't remembered, which bounds the memory
BREAK = -1  # the text's beginning, or a character that is written as bytes


class PieceTransducer:
    """The vocabulary as a transducer from characters to piece ids.

    The normaliser puts a space sign before the text and in place of spaces. An arc reads a
    piece's characters and writes its id; for a character that no piece has, the fallback arc
    writes its UTF-8 bytes. A byte-pair vocabulary cuts text by merges in a fixed order, and two
    pieces stand next to each other in a result exactly if those two alone are also cut apart
    there. So the arc from one piece to the next weighs 0 if that holds and infinity if not. The
    path of finite weight through the transducer composed with a text is then the encoding.

    The arcs are compiled into an automaton that finds all pieces ending at each character.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        self.names = [pieces.id_to_piece(i) for i in ids]
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if pieces.is_byte(i)}
        silent = {i for i in ids if pieces.is_control(i) or pieces.is_unknown(i)}
        own = [i for i in ids if i not in silent and not pieces.is_byte(i)]
        self.order = {self.names[i]: -pieces.get_score(i) for i in own}
        self.spelled = [b"" if i in silent else self.names[i].encode() for i in ids]
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.arcs = ahocorasick.Automaton()
        for i in own:
            self.arcs.add_word(self.names[i], (len(self.names[i]), i))
        self.arcs.make_automaton()
        self.ends: dict[int, tuple | None] = {}
        self.finite: dict[tuple[int, int], bool] = {}
        self.paths: dict[str, tuple[int, ...]] = {}

    def edges(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """What stands at the piece's left and right end while its characters are merged.

        Merges go by their order, the leftmost of equal ones first. Each part comes with the order
        of the merge that ends it. None if the merges don't lead to this piece.
        """
        if piece not in self.ends:
            parts, left, right = list(self.names[piece]), [], []
            while pairs := [(self.order[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.order]:
                order, i = min(pairs)
                if i == 0:
                    left.append((parts[0], order))
                if i == len(parts) - 2:
                    right.append((parts[-1], order))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            never = float("inf")
            self.ends[piece] = ([*left, (parts[0], never)], [*right, (parts[0], never)]) if len(parts) == 1 else None
        return self.ends[piece]

    def weigh(self, pair: tuple[int, int]) -> bool:
        """Whether the arc from one piece to the next has a finite weight: no merge across comes first."""
        if len(self.finite) > KEPT_WEIGHTS:
            self.finite.clear()
        before, after = (self.edges(i) if i != BREAK else ([], []) for i in pair)
        self.finite[pair] = fits = before is not None and after is not None and not any(
            (across := self.order.get(a + b)) is not None and across < a_ends and across <= b_ends
            for a, a_ends in before[1] for b, b_ends in after[0])
        return fits

    def shortest_path(self, text: str) -> list[int]:
        """Ids along the path of least weight, in the tropical semiring: sums along it, the least of all.

        Every prefix has one encoding, so each place keeps the one piece that ends there.
        """
        finite, last, starts, settled = self.finite, [BREAK] * (len(text) + 1), list(range(-1, len(text))), 0
        for at, (length, piece) in self.arcs.iter(text):
            if at >= settled:
                pair = last[at + 1 - length], piece
                fits = finite.get(pair)
                if fits or (fits is None and self.weigh(pair)):
                    settled = at + 1
                    last[settled], starts[settled] = piece, settled - length
        path, end = [], len(text)
        while end:
            if last[end] == BREAK:
                path.extend(self.bytes[b] for b in reversed(text[end - 1].encode()))
            else:
                path.append(last[end])
            end = starts[end]
        return path[::-1]

    def word(self, word: str) -> tuple[int, ...]:
        """Ids of a pre-token; each distinct one takes the path once per worker while it is remembered."""
        if (ids := self.paths.get(word)) is None:
            ids = tuple(self.shortest_path(word))
            if len(word) <= LONG_WORD:
                if len(self.paths) > KEPT_PATHS:
                    self.paths.clear()
                self.paths[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.word, pre_tokens(text))))

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell; begin, end and unknown tokens spell nothing."""
        spelled = b"".join(map(self.spelled.__getitem__, ids))
        return spelled.decode(errors="replace").replace(SPACE, " ").removeprefix(" ")


def id_lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(rows), np.int32, ends[-1]))


def encoded(text: Column, model: bytes) -> Column:
    """Piece ids of a text, without begin, end or other special tokens."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = PieceTransducer(model)
        for texts in batches:
            yield id_lists([transducer.encode(text.as_py()) for text in texts])

    return encode(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of piece ids."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = PieceTransducer(model)
        for rows in batches:
            yield pd.Series([transducer.decode(row.tolist()) for row in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``token_ids``, ``n_tokens``, and whether decoding gives the text back.

    A missing text counts as empty and has no tokens. A text that itself holds the space sign
    comes back with spaces in its place. Repeated rows are encoded each.
    """
    @F.arrow_udf("token_ids array<int>, round_trip boolean")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = PieceTransducer(model)
        for texts in batches:
            parts, same = [], []
            for first in range(0, len(texts), 256):
                rows = []
                for text in texts[first:first + 256].to_pylist():
                    rows.append(transducer.encode(text))
                    same.append(transducer.decode(rows[-1]) == text.replace(SPACE, " "))
                parts.append(id_lists(rows))
            ids = pa.concat_arrays(parts) if parts else id_lists([])
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["token_ids", "round_trip"])

    return docs.select("doc_id", both_ways(whole_text()).alias("code")).select(
        "doc_id", "code.token_ids", F.size("code.token_ids").cast("long").alias("n_tokens"), "code.round_trip")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, each checked by decoding."""
    return encode_documents(read(spark, data_dir, "documents"), model_bytes())
