"""Parity sketches: each member of a set flips the bit indexed by its hash.

Members common to two sets cancel out, so the Hamming distance between two sketches never exceeds
the size of the sets' symmetric difference. This gives two filters with no false negatives:

* **Signatures.** A sketch with one bit per hash value is split into blocks, each XOR-reduced to
  one word. Sets that differ in at most ``d`` members differ in at most ``d`` blocks, so by
  the pigeonhole principle they match in at least one of any ``d + 1`` blocks.
* **Compact sketches** with a few bits per member, compared directly by Hamming distance.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shredline.llm.batches import GOLDEN_GAMMA, concat_ranges, mix64, start_offsets
from shredline.llm.shingles import PackedSets

# Ratio of total blocks to blocks that may differ. The extra blocks let a set drop its most frequent signatures.
_BLOCK_OVERHEAD_FACTOR = 1.3
_COMPACT_BITS_PER_MEMBER = 8
_MAX_SET_SIZE = 2**31


class Signatures(NamedTuple):
    """Signatures for a batch of sets, with each set in at most one size band.

    Attributes:
        values: Signatures concatenated in set order. The lowest bit of each is the parity of its band.
        counts: Number of signatures per set.
        spare: Number of signatures each set may drop, provided all sets drop them in the same global order.
    """

    values: np.ndarray
    counts: np.ndarray
    spare: np.ndarray


class SizeBands:
    """Sketch layouts for a given Jaccard threshold.

    The block count must grow with set size, so sizes are bucketed into geometric bands. Two sets
    are compared in the smaller set's band. Bands are wide enough that a set only needs sketches
    for its own band and at most the one below: one even band and one odd.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a Jaccard threshold must be above 0 and at most 1, not {threshold}"
            )
        self.shared, self.of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        upper_bounds = [4]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(int(upper_bounds[-1] * max(1.5, threshold**-2)) + 1)
        self._tops = np.array(upper_bounds)
        max_distances = self.max_distance(
            self._tops, self._tops * self.of // self.shared
        )
        self._blocks = np.ceil((max_distances + 1) * _BLOCK_OVERHEAD_FACTOR).astype(
            np.int64
        )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (size + other_size) * (self.of - self.shared) // (self.of + self.shared)

    def signatures(self, sets: PackedSets, parity: int) -> Signatures:
        """Compute each set's signatures for its band with the given parity, if it has one."""
        own_band = np.searchsorted(self._tops, sets.sizes)
        lowest_band = np.searchsorted(
            self._tops, -(-sets.sizes * self.shared // self.of)
        )
        band = np.where(own_band % 2 == parity, own_band, lowest_band)
        has_band = (band % 2 == parity) & (sets.sizes > 0)
        max_candidate_size = np.where(
            band == own_band, sets.sizes * self.of // self.shared, self._tops[band]
        )
        required_counts = (
            self.max_distance(sets.sizes, max_candidate_size) + 1
        ) * has_band
        block_counts = self._blocks[band] * has_band

        words = _xor_blocks(sets, block_counts)
        set_ids = np.repeat(np.arange(len(block_counts)), block_counts)
        selected = _select_signature_blocks(words, set_ids, required_counts)
        block_ids = concat_ranges(band << 32, block_counts)[selected].astype(np.uint64)
        values = mix64(words[selected] + block_ids * GOLDEN_GAMMA) & ~np.uint64(
            1
        ) | np.uint64(parity)
        counts = np.bincount(set_ids[selected], minlength=len(block_counts))
        return Signatures(values, counts, counts - required_counts)


def compact_sketches(sets: PackedSets) -> np.ndarray:
    """Build a compact sketch for each set, as equal-width rows of 64-bit words."""
    width = len(sets.members) * _COMPACT_BITS_PER_MEMBER // (64 * len(sets.sizes)) + 1
    sketches = np.zeros(len(sets.sizes) * width, np.uint64)
    word_indices = sets.owners() * width + _hash_to_range(sets.members, width)
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (sets.members & np.uint64(63))
    )
    return sketches.reshape(-1, width)


def hamming_distances(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from a compact sketch to each candidate sketch."""
    return np.bitwise_count(candidates ^ sketch).sum(axis=1, dtype=np.int64)


def _hash_to_range(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    return ((hashes >> np.uint64(34)).astype(np.int64) * num_buckets) >> 30


def _xor_blocks(sets: PackedSets, block_counts: np.ndarray) -> np.ndarray:
    """Return the XOR of the members in each block of each set."""
    members = sets.members[np.repeat(block_counts > 0, sets.sizes)]
    sizes = sets.sizes * (block_counts > 0)
    words = np.zeros(block_counts.sum(), np.uint64)
    np.bitwise_xor.at(
        words,
        np.repeat(start_offsets(block_counts), sizes)
        + _hash_to_range(members, np.repeat(block_counts, sizes)),
        members,
    )
    return words


def _select_signature_blocks(
    words: np.ndarray, set_ids: np.ndarray, required_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the blocks to use as signatures.

    Empty blocks collide across unrelated sets, so they are only used to reach the required count.
    """
    selected = words != 0
    shortfall = required_counts - np.bincount(
        set_ids[selected], minlength=len(required_counts)
    )
    empty_blocks = np.flatnonzero(~selected)
    rank = np.arange(len(empty_blocks)) - np.searchsorted(
        set_ids[empty_blocks], set_ids[empty_blocks]
    )
    selected[empty_blocks[rank < shortfall[set_ids[empty_blocks]]]] = True
    return selected
