"""Byte-level BPE encoding and decoding on DataFrames, with no shuffles and bounded worker memory."""

import base64
import os
from array import array
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from shredline.errors import SettingError
from shredline.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    broadcast_with_code,
)
from shredline.llm.documents import coalesce_empty
from shredline.llm.transducers import MergeTransducer, StreamDecoder

# The published pre-tokenization pattern for the 50k vocabularies. Each piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"

_IDS_FIELD = StructField("ids", ArrayType(IntegerType()))
_TEXT_FIELD = StructField("text", StringType())
_MAX_CACHED_PIECES = 400_000
_MISSES_BEFORE_CACHE_RESET = 10 * _MAX_CACHED_PIECES
_MAX_CACHED_PIECE_LENGTH = 32
_MAX_EAGER_SPLIT_CHARS = 1 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file into a token-to-id mapping. Defaults to the 50k vocabulary in ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingError(
                f"give the path of a rank file, or set TOKENIZER_DIR to the folder with {RANK_FILE}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class Tokenizer:
    """BPE tokenizer backed by a broadcast vocabulary. It has no special tokens.

    Rows are processed independently, so null and duplicate document ids are allowed. Other columns
    pass through, except that a column with the same name as an output column is overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        self._encode = partial(
            _encode_batches,
            encoder=broadcast_with_code(spark, TextEncoder(ranks, pattern)),
        )
        self._decode = partial(
            _decode_batches, decoder=broadcast_with_code(spark, StreamDecoder(ranks))
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with an ``ids`` array of token ids. Null or empty text yields an empty array."""
        return _map_batches(_sanitize_texts(df), self._encode, _IDS_FIELD)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into ``text``. Null arrays count as empty; unknown ids and invalid UTF-8 become U+FFFD."""
        sanitized_ids = F.expr(
            "transform(coalesce(ids, array()), id -> coalesce(try_cast(id AS int), -1))"
        )
        return _map_batches(
            df.drop("text").withColumn("ids", sanitized_ids), self._decode, _TEXT_FIELD
        )

    def round_trip(self, df: DataFrame) -> DataFrame:
        """Compute ``decode(encode(df))`` using a single Python worker per task."""
        encode, decode = self._encode, self._decode
        return _map_batches(
            _sanitize_texts(df),
            lambda batches: decode(encode(batches)),
            _IDS_FIELD,
            _TEXT_FIELD,
        )


def _sanitize_texts(df: DataFrame) -> DataFrame:
    return df.drop("ids").withColumn("text", F.make_valid_utf8(coalesce_empty("text")))


def _map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], *added_fields: StructField
) -> DataFrame:
    return df.mapInArrow(func, StructType([*df.drop("text").schema, *added_fields]))


def _encode_batches(batches: Batches, encoder: Broadcast) -> Batches:
    for batch in split_batches(batches, "text"):
        encoded = [encoder.value.encode(text) for text in batch["text"].to_pylist()]
        ids = to_list_array(
            np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        )
        yield batch.append_column("ids", ids).drop_columns("text")


def _decode_batches(batches: Batches, decoder: Broadcast) -> Batches:
    for batch in batches:
        stream = decoder.value
        texts = [
            stream.feed(memoryview(ids.values.to_numpy())) + stream.finish()
            for ids in batch["ids"]
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


class TextEncoder(dict):
    """Splits text into pieces and encodes each with the merge transducer.

    The dict caches packed token ids for recently seen short pieces, which make up most of any text.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        super().__init__()
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._transducer = MergeTransducer(ranks)
        self._misses = 0

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Very long text is split lazily to avoid materialising all its pieces."""
        if len(text) <= _MAX_EAGER_SPLIT_CHARS:
            return np.frombuffer(
                b"".join(map(self.__getitem__, self._pattern.findall(text))), np.int32
            )
        packed = bytearray()
        for match in self._pattern.finditer(text):
            packed += self[match[0]]
        return np.frombuffer(packed, np.int32)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        packed = array(
            "i",
            (
                [self._ranks[data]]
                if data in self._ranks
                else self._transducer.encode(data)
            ),
        ).tobytes()
        self._misses += 1
        if self._misses % _MISSES_BEFORE_CACHE_RESET == 0:
            self.clear()
        if len(data) <= _MAX_CACHED_PIECE_LENGTH and len(self) < _MAX_CACHED_PIECES:
            self[piece] = packed
        return packed
