"""Vectorized word splitting and hashing over a block of texts stored in one UTF-8 buffer."""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    to_binary,
)

LEADING_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for ``Texts.matching`` that flags each byte matching the regex."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow column, treating nulls as empty strings."""
        data, offsets = from_binary(strings, np.uint8)
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def values(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only, preserving byte positions."""
        return Texts(self.data.lower(), self.offsets)

    def translate(self, table: bytes) -> "Texts":
        return Texts(self.data.translate(table), self.offsets)

    def matching(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(table), bool)

    def words(self, word_mask: np.ndarray) -> "Words":
        """Return the maximal runs of bytes selected by ``word_mask``, split at text boundaries."""
        continues_word = np.zeros(len(word_mask) + 1, dtype=bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def characters_before(
        self, positions: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within their text."""
        continuation_idx = np.flatnonzero(self.values & 0xC0 == 0x80)
        text_starts = self.offsets[text_idx]
        n_continuation = np.searchsorted(continuation_idx, positions) - np.searchsorted(
            continuation_idx, text_starts
        )
        return positions - text_starts - n_continuation

    def in_cells(
        self, cell_counts: np.ndarray, cell_size: int, margin: int, pad_byte: bytes
    ) -> np.ndarray:
        """Return the bytes with text ``i`` padded to ``cell_counts[i] * cell_size`` bytes.

        Each text's first cell starts with ``margin`` padding bytes. The same margin is appended
        after the last text.
        """
        padding = pad_byte * margin
        bounds = pairwise(self.offsets.tolist())
        padded = [
            (padding + self.data[start:end]).ljust(count * cell_size, pad_byte)
            for (start, end), count in zip(bounds, cell_counts.tolist())
        ]
        return np.frombuffer(b"".join([*padded, padding]), np.uint8)


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in ``texts``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.counts)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        sums = mix64(self.heads) + self.lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_chunks)
        chunks = self._read(
            self.starts[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        )
        chunk_hashes = mix64(mix64(chunks) + chunk_offsets.astype(np.uint64))
        sums[long_word_idx] += reduce_segments(
            np.add, chunk_hashes, lengths_to_offsets(n_chunks)
        )
        return mix64(sums)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words_and_gaps = to_binary(self.texts.values, boundaries)
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        windows = sliding_byte_windows(self.texts.values, "<u8")
        return windows[starts] & LEADING_BYTE_MASKS[np.minimum(lengths, 8)]


def sliding_byte_windows(values: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte position, zero-padded past the end."""
    padded = np.concatenate([values, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(values), dtype, padded, strides=(1,))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, size):
        combined *= _NGRAM_HASH_BASE
        combined += hashes[step : step + count]
    return mix64(combined)
