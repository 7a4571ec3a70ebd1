"""Vectorized word shingling: convert a batch of texts to sorted sets of 64-bit shingle hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shredline.llm.batches import (
    GOLDEN_GAMMA,
    concat_ranges,
    mix64,
    start_offsets,
    to_utf8_buffers,
)

_SPACE, _TAB, _CARRIAGE_RETURN = b" \t\r"
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class PackedSets(NamedTuple):
    """Multiple sets stored as a flat ``members`` array, sorted within each set, plus the set ``sizes``."""

    members: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the set that each member belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit hash of each set as two 64-bit halves."""
        return _sum_segments(self.members, self.sizes), _sum_segments(
            mix64(self.members), self.sizes
        )


def shingle_sets(texts: pa.Array, width: int) -> PackedSets:
    """Return the distinct hashed shingles of ``width`` words in each text, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words produces a single
    shingle containing all of them, and a text with no words produces none.
    """
    word_hashes, word_counts = _hash_words(pc.ascii_lower(texts))
    padded_starts = start_offsets(word_counts + width)
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = word_hashes

    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * GOLDEN_GAMMA + padded[
            shift : shift + len(hashes)
        ]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return _deduplicate_segments(
        mix64(hashes[concat_ranges(padded_starts, shingle_counts)]), shingle_counts
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text. Words are read in 8-byte chunks."""
    data, offsets = to_utf8_buffers(texts)
    data = np.insert(
        np.append(data, np.full(8, _SPACE, np.uint8)), offsets[:-1], _SPACE
    )
    in_word = (data != _SPACE) & ((data < _TAB) | (data > _CARRIAGE_RETURN))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA

    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    byte_pos = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunks = (
        uint64_view[starts[word_idx] + byte_pos]
        & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_pos, 8)]
    )
    hashes[long_words] += _sum_segments(
        mix64(mix64(chunks) + byte_pos.astype(np.uint64)), extra_chunks
    )
    return hashes, np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))


def _deduplicate_segments(values: np.ndarray, counts: np.ndarray) -> PackedSets:
    """Sort each contiguous segment in place and return its distinct values."""
    starts = start_offsets(counts)
    for start, count in zip(starts.tolist(), counts.tolist()):
        values[start : start + count].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[starts[counts > 0]] = True
    return PackedSets(
        values[is_first], _sum_segments(is_first.astype(np.int64), counts)
    )


def _sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    ends = np.cumsum(lengths)
    return prefix_sums[ends] - prefix_sums[ends - lengths]
