"""Helpers for operators that process Arrow batches in Python workers."""

import pickle
from collections.abc import Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

TARGET_BATCH_BYTES = 1 << 20

# SplitMix64 constants: the increment and the finaliser multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_batch_bounds(
    texts: pa.Array, max_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges with about ``max_bytes`` of text each, to bound worker memory."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    batch_ids = start_offsets(byte_lengths) // max_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    )


def split_batches(
    batches: Batches, column: str, max_bytes: int = TARGET_BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries so each holds about ``max_bytes`` of text in ``column``."""
    for batch in batches:
        for start, end in iter_batch_bounds(batch[column], max_bytes):
            yield batch.slice(start, end - start)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and an offsets array: each text's start, then the total length."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which each output bit depends on every input bit."""
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def broadcast_with_code(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers reuse their copy across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, model: Any) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
