"""Byte-level BPE implemented as a tree reduction, with `BytePairCodec.join` as the associative combine step."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.core.arrays import to_list_array, flat_bytes, list_offsets
from riskloom.llm.core.frames import (
    make_arrow_udf_with_setup,
    text_or_empty,
    with_struct_fields,
)
from riskloom.llm.tokens.merges import (
    MergeTable,
    merge_piece,
    merge_pieces,
    build_merge_table,
)
from riskloom.llm.tokens.vocabularies import (
    TOKEN_IDS_TYPE,
    SPLIT_PATTERN,
    WordCache,
    read_ranks,
    split_at_word_boundaries,
)

# Positions where a text can be split without changing the match boundaries of SPLIT_PATTERN: after a
# non-whitespace character and away from contractions, or well inside a run of whitespace or apostrophes.
_SAFE_SPLIT_PATTERN = r"(?<=\S)(?<!'.{0,2})(?=[^'])|(?<=\s)(?=\s\s)|(?<=')(?='')"
# Decoding this many tokens on each side yields enough bytes for the lookarounds in _SAFE_SPLIT_PATTERN.
_SPLIT_CONTEXT_CHARS = 4


def encode_documents(
    docs: DataFrame, ranks_file: Path | str, leaf_size: int = 1024
) -> DataFrame:
    """Add `token_ids`, the full text encoded without special tokens. Null or empty text yields an empty array.

    Rows are encoded independently, regardless of ids, ties or duplicates. `leaf_size` does not affect the result.
    """
    broadcast_table = _broadcast_merge_table(docs, ranks_file)

    def setup() -> Callable[[pa.Array], pa.Array]:
        codec = BytePairCodec(MergeTable(*broadcast_table.value), leaf_size)
        return lambda texts: pa.array(
            codec.encode(texts.to_pylist()), TOKEN_IDS_TYPE, size=len(texts)
        )

    return with_struct_fields(
        docs,
        F.struct(
            make_arrow_udf_with_setup(docs, setup, "array<int>")(text_or_empty()).alias(
                "token_ids"
            )
        ),
    )


def decode_documents(
    df: DataFrame, ranks_file: Path | str, leaf_size: int = 1024
) -> DataFrame:
    """Add `decoded`, the bytes of `token_ids`. Null arrays and null ids decode to no bytes; unknown ids raise."""
    broadcast_table = _broadcast_merge_table(df, ranks_file)

    def setup() -> Callable[[pa.Array], pa.Array]:
        codec = BytePairCodec(MergeTable(*broadcast_table.value), leaf_size)

        def decode(id_lists: pa.ListArray) -> pa.Array:
            ids = id_lists.flatten()
            bounds = pairwise(list_offsets(id_lists))
            return pa.array(
                [
                    codec.decode(ids[start:end].drop_null().to_numpy().tolist())
                    for start, end in bounds
                ],
                pa.binary(),
            )

        return decode

    return with_struct_fields(
        df,
        F.struct(
            make_arrow_udf_with_setup(df, setup, "binary")("token_ids").alias("decoded")
        ),
    )


def _broadcast_merge_table(df: DataFrame, ranks_file: Path | str) -> Broadcast:
    """Broadcast the merge table as a plain tuple, since executors cannot unpickle this package's classes."""
    return df.sparkSession.sparkContext.broadcast(
        tuple(build_merge_table(read_ranks(ranks_file)))
    )


class BytePairCodec:
    """Divide-and-conquer BPE encoder and decoder. Every token must be reachable by merges, as in trained BPE."""

    def __init__(self, table: MergeTable, leaf_size: int = 1024):
        if leaf_size < 1:
            raise ValueError("leaf_size must be positive")
        self._table, self._leaf_size, self._known_words = (
            table,
            leaf_size,
            WordCache([self._encode_words]),
        )
        self._bytes_of = {
            rank: token for token, rank in table.ranks.items()
        }.__getitem__
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._clean_cut = regex.compile(_SAFE_SPLIT_PATTERN).match

    def encode(self, texts: Sequence[str]) -> Iterator[list[int]]:
        """Return each text's token ids by encoding all leaf chunks in one batch and tree-reducing them per text."""

        def tree_reduce(text: str, map_leaf: Callable, combine: Callable):
            if len(text) <= self._leaf_size:
                return map_leaf(text)
            return combine(
                tree_reduce(text[: len(text) // 2], map_leaf, combine),
                tree_reduce(text[len(text) // 2 :], map_leaf, combine),
            )

        leaves = [
            leaf
            for text in texts
            for leaf in tree_reduce(text, lambda chunk: [chunk], list.__add__)
        ]
        [(ids, offsets)] = self._known_words.encode(
            *split_at_word_boundaries(pa.array(leaves, pa.string()))
        )
        encoded_leaves = (ids[start:end].tolist() for start, end in pairwise(offsets))
        return (
            tree_reduce(text, lambda _: next(encoded_leaves), self.join)
            for text in texts
        )

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= self._leaf_size:
            return b"".join(map(self._bytes_of, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Combine the encodings of two texts into the encoding of their concatenation.

        A window around the boundary is re-encoded and expanded until its first and last tokens are unchanged.
        Tokens outside it are then stable: its edges are safe split points, so outside pieces keep their boundaries,
        and within a piece a token sequence is the correct encoding if and only if each adjacent pair is the encoding
        of its own bytes. Every adjacent pair in the result comes from `left`, the window or `right`.
        """
        if not left or not right:
            return left + right
        lookbehind = lookahead = _SPLIT_CONTEXT_CHARS
        while True:
            start = next(
                (
                    pos
                    for pos in range(len(left) - lookbehind, 0, -1)
                    if self._can_cut(left, pos)
                ),
                0,
            )
            end = next(
                (
                    pos
                    for pos in range(lookahead, len(right))
                    if self._can_cut(right, pos)
                ),
                len(right),
            )
            pieces = self._pieces(self.decode(left[start:] + right[:end]).decode())
            window = [
                rank
                for piece in pieces
                for rank in merge_piece(piece.encode(), self._table.ranks.get)
            ]
            if start > 0 and window[0] != left[start]:
                lookbehind = 2 * (len(left) - start)
            elif end < len(right) and window[-1] != right[end - 1]:
                lookahead = 2 * end
            else:
                return left[:start] + window + right[end:]

    def _can_cut(self, ids: list[int], pos: int) -> bool:
        after = self.decode(ids[pos : pos + _SPLIT_CONTEXT_CHARS])
        if 0x80 <= after[0] < 0xC0:
            return False
        before = self.decode(ids[max(pos - _SPLIT_CONTEXT_CHARS, 0) : pos]).decode(
            errors="replace"
        )
        return (
            self._clean_cut(before + after.decode(errors="replace"), len(before))
            is not None
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pieces = pa.array(list(map(self._pieces, words)), pa.list_(pa.string()))
        ids, offsets = merge_pieces(*flat_bytes(pieces.flatten()), self._table)
        return to_list_array(ids, offsets[list_offsets(pieces)])
