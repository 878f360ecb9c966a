"""Loaders for public vocabulary files, and a cache that avoids re-tokenizing repeated words.

The files are read on the driver and broadcast, so executors do not need local copies. Their size
depends only on the vocabulary and is a few megabytes.
"""

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from riskloom.llm.core.arrays import to_binary_array, flat_bytes, list_offsets

# Vocabulary files used by the built-in queries and the pipeline.
BYTE_BPE_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Byte-level BPE pre-tokenization pattern. Each matched piece is merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())

Encoder = Callable[[list[str]], pa.ListArray]

_WORDS_PER_CALL = 2048
# UTF-8 lead bytes of non-ASCII whitespace.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read a ranks file containing one Base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, end inclusive, marking spaces before a word and newlines after one.

    No match of SPLIT_PATTERN crosses such a boundary or depends on the text beyond it.
    """
    is_visible = np.arange(256) > 0x20
    is_visible[_UNICODE_SPACE_LEAD_BYTES] = False
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[:-2] = (data[:-1] == 0x20) & is_visible[data[1:]]
    boundaries[1:-1] |= (data[1:] == 0x0A) & (data[:-1] > 0x20) & (data[:-1] < 0x80)
    return boundaries


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts using `find_word_boundaries` and return the flattened words and per-text offsets."""
    data, offsets = flat_bytes(texts)
    boundaries = find_word_boundaries(data)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Caches each encoder's token ids per word across batches.

    When the cached words exceed `most_bytes`, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(self, encoders: Sequence[Encoder], most_bytes: int = 12 << 20):
        self._encoders = encoders
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.string())
        self._ids = [pa.array([], TOKEN_IDS_TYPE) for _ in encoders]

    def encode(
        self, words: pa.Array, offsets: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the flattened token ids and per-text offsets for each encoder."""
        num_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        self._words, results = dict_array.dictionary, []
        new_words = self._words[num_cached:].to_numpy(zero_copy_only=False).tolist()
        for index, encode in enumerate(self._encoders):
            new_ids = [
                encode(new_words[start : start + _WORDS_PER_CALL])
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            ]
            self._ids[index] = pa.concat_arrays([self._ids[index], *new_ids])
            ids = self._ids[index].take(dict_array.indices[num_cached:])
            results.append((ids.flatten().to_numpy(), list_offsets(ids)[offsets]))
        while self._words.nbytes > self._most_bytes and len(self._words):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], [
                ids[:half] for ids in self._ids
            ]
        return results
