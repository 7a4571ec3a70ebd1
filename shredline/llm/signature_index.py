"""Pigeonhole similarity join: bucket documents so that every similar pair shares at least one bucket."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredline.llm.batches import Batches, to_list_array, split_batches
from shredline.llm.documents import join_without_sort
from shredline.llm.parity_sketches import SizeBands
from shredline.llm.shingles import shingle_sets
from shredline.operators.frames import aggregate, attach
from shredline.sinks.folders import ScratchDir

_SIGNATURES_PER_SHARD = 1 << 19
_PACKED_TEXT_BYTES = 2 << 20
_PACKET_SCHEMA = "route long, shard long, residues array<int>, doc_ids array<long>"


def find_shared_signatures(
    texts: DataFrame, bands: SizeBands, width: int, total_signatures: int
) -> DataFrame:
    """``signature`` and ``doc_id`` for each occurrence of a signature that occurs more than once.

    Most of the ``total`` signatures occur once and never become rows. They travel in packets, as
    the number of a shard and a 32-bit residue. Shards are added as the corpus grows, so the share
    of signatures that coincide by chance stays the same; such a chance only adds a candidate.
    """
    shards = total_signatures // _SIGNATURES_PER_SHARD + 1
    shards = max(
        shards, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Sort so that a retried task produces the same batches and routing keys.
    sorted_df = texts.sortWithinPartitions("doc_id")
    packets = sorted_df.mapInArrow(
        partial(_pack_signatures, bands=bands, width=width, shards=shards),
        _PACKET_SCHEMA,
    )
    return packets.groupBy("route").applyInArrow(
        _find_duplicate_signatures, "signature long, doc_id long"
    )


def build_candidate_buckets(
    occurrences: DataFrame, set_stats: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return one row per bucket member: ``bucket``, ``doc_id`` and the bucket's ``centre``.

    Prefix filtering drops the ``spare`` most frequent signatures of each set, so boilerplate
    shared by many documents does not create buckets. The centre is the member with the fewest
    unshared signatures, stored as a struct of that count and its ``doc_id``.

    Args:
        occurrences: The output of :func:`find_shared_signatures`.
        set_stats: The documents to index, with their total (``signatures``) and droppable
            (``spare``) signature counts, indexed by band parity.
        scratch: Scratch directory for intermediate results.
    """
    indexed = join_without_sort(
        occurrences, set_stats.select("doc_id", "signatures", "spare"), "doc_id"
    )
    banded = indexed.withColumn("parity", F.expr("int(signature & 1)"))
    postings = scratch.save(
        banded.withColumns(
            {name: F.expr(f"{name}[parity]") for name in ("signatures", "spare")}
        )
    )

    frequencies = aggregate(postings, ["signature"], frequency="count(*)").where(
        "frequency > 1"
    )
    sketch_window = Window.partitionBy("doc_id", "parity")
    ranked = attach(postings, frequencies, ["signature"]).withColumns(
        {
            "rank": F.row_number().over(
                sketch_window.orderBy(F.desc("frequency"), F.desc("signature"))
            ),
            "unshared": F.col("signatures") - F.count("*").over(sketch_window),
        }
    )
    filtered = scratch.save(
        ranked.where("rank > spare").selectExpr(
            "signature AS bucket", "doc_id", "unshared"
        )
    )
    return scratch.save(_deduplicate_buckets(filtered))


def _deduplicate_buckets(postings: DataFrame) -> DataFrame:
    """Drop singleton buckets and keep one bucket per member set, since similar documents share many signatures."""
    buckets = aggregate(
        postings,
        ["bucket"],
        size="count(*)",
        centre="min(struct(unshared, doc_id))",
        members="sum(CAST(xxhash64(doc_id) AS decimal(20)))",
    )
    distinct_buckets = aggregate(
        buckets.where("size > 1"), ["size", "centre", "members"], bucket="min(bucket)"
    )
    return attach(postings, distinct_buckets, ["bucket"]).select(
        "bucket", "doc_id", "centre"
    )


def _pack_signatures(
    batches: Batches, bands: SizeBands, width: int, shards: int
) -> Batches:
    """Yield packets that route each signature to its shard at most once per batch.

    A signature duplicated within a batch is already known to be shared. Its occurrences use a
    batch-specific routing key, and its shard receives one copy without a document id. This
    prevents hot signatures from skewing a shard.
    """
    for batch in split_batches(batches, "text", _PACKED_TEXT_BYTES):
        batch_ids = batch["doc_id"].to_numpy()
        shingles = shingle_sets(batch["text"], width)
        sketches = [bands.signatures(shingles, parity) for parity in (0, 1)]
        hashes = np.concatenate([sketch.values for sketch in sketches])
        signatures = (hashes % np.uint64(shards << 32)).astype(np.int64)
        doc_ids = np.concatenate(
            [np.repeat(batch_ids, sketch.counts) for sketch in sketches]
        )
        is_duplicate = _is_duplicated(signatures)
        yield _build_packets(signatures[~is_duplicate], doc_ids[~is_duplicate])
        yield _build_packets(np.unique(signatures[is_duplicate]))
        yield _build_packets(
            signatures[is_duplicate],
            doc_ids[is_duplicate],
            route=int(batch_ids[0]) | -(1 << 63),
        )


def _build_packets(
    signatures: np.ndarray, doc_ids: np.ndarray | None = None, route: int | None = None
) -> pa.RecordBatch:
    """Pack signatures into one row per shard. The routing key ``route`` defaults to the shard id."""
    order = np.sort(signatures >> 32 << 32 | np.arange(len(signatures))) & 0xFFFFFFFF
    shard_ids, counts = np.unique(signatures >> 32, return_counts=True)
    return pa.record_batch(
        {
            "route": shard_ids if route is None else np.full_like(shard_ids, route),
            "shard": shard_ids,
            "residues": to_list_array(signatures[order].astype(np.int32), counts),
            "doc_ids": (
                to_list_array(order[:0], 0 * counts)
                if doc_ids is None
                else to_list_array(doc_ids[order], counts)
            ),
        }
    )


def _find_duplicate_signatures(packets: pa.Table) -> pa.Table:
    counts = pc.list_value_length(packets["residues"]).to_numpy()
    residues = pc.list_flatten(packets["residues"]).to_numpy().view(np.uint32)
    signatures = np.repeat(packets["shard"].to_numpy() << 32, counts) | residues
    has_id = np.repeat(pc.list_value_length(packets["doc_ids"]).to_numpy() > 0, counts)
    is_duplicate = _is_duplicated(signatures)[has_id]
    doc_ids = pc.list_flatten(packets["doc_ids"]).to_numpy()
    return pa.table(
        {"signature": signatures[has_id][is_duplicate], "doc_id": doc_ids[is_duplicate]}
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    match_idx = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[match_idx]] = is_duplicate[order[match_idx + 1]] = True
    return is_duplicate
