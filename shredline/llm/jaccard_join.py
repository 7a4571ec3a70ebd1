"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by its lowest id.
2. Representatives whose parity sketches match in a block become candidates (:mod:`.signature_index`).
3. Candidates are clustered around hub documents. Clusters are partitioned into cells of bounded
   size, and a pair of cells (a tile) is compared in one task only if it contains candidate pairs.
   Each pair is therefore compared once, however many blocks it shares, and candidate pairs are
   never materialised as rows.
4. Each tile prunes pairs by the Hamming distance of their sketches and verifies the rest against
   the full shingle sets.

Shingles are compared by their 64-bit hashes. A text with no words matches nothing, not even its
own duplicates. Rows with a null id are dropped. If several rows share an id, the one with the most
shingles is used.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredline.llm.batches import Batches, to_list_array, split_batches
from shredline.llm.components import connected_components
from shredline.llm.documents import (
    join_without_sort,
    select_texts_with_ids,
    exclude_documents,
)
from shredline.llm.parity_sketches import SizeBands, compact_sketches, hamming_distances
from shredline.llm.shingles import PackedSets, shingle_sets
from shredline.llm.signature_index import (
    build_candidate_buckets,
    find_shared_signatures,
)
from shredline.operators.frames import aggregate, attach, get_latest_records, select
from shredline.sinks.folders import ScratchDir

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_CELL_DOCUMENTS = 128

_MAX_CELL_SHINGLES = 1 << 20
_DIGEST_COLUMNS = ["n_shingles", "high", "low"]
_SUMMARY_SCHEMA = "doc_id long, n_shingles long, high long, low long, signatures array<long>, spare array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, hub long, shingles array<long>"


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    cell_documents: int = MAX_CELL_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest connected id).

    Documents that match their cluster's hub are already connected, so they are not compared with
    each other. The cost of a group of close duplicates is therefore linear in its size.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        join = _SimilarityJoin(documents, width, threshold, cell_documents, scratch)
        candidates = join.candidates_with_hubs_verified()
        hub_edges = select(candidates.where("at_hub"), a="hub", b="doc_id")
        edges = (
            join.compare(candidates, spanning=True).select("a", "b").union(hub_edges)
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "class_id"
        )
        labelled = attach(join.classes, components, ["class_id"], "left")
        groups = select(
            labelled,
            "doc_id",
            "n_shingles",
            component_id="coalesce(component, class_id)",
        )
        return ScratchDir.until_exit(documents.sparkSession).save(groups)


def find_similar_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    cell_documents: int = MAX_CELL_DOCUMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and the documents that have each set.

    Returns:
        A tuple of DataFrames. The first has class id pairs ``a`` < ``b`` with their ``jaccard``.
        The second has each document's ``doc_id``, ``n_shingles``, ``class_id`` and ``n_links``,
        the number of documents similar to it.
    """
    output_dir = ScratchDir.until_exit(documents.sparkSession)
    with ScratchDir(documents.sparkSession) as scratch:
        join = _SimilarityJoin(documents, width, threshold, cell_documents, scratch)
        pairs = output_dir.save(
            join.compare(select(join.candidates, "*", at_hub="false"), spanning=False)
        )
        class_sizes = aggregate(join.classes, ["class_id"], links="count(*)")
        adjacency = pairs.selectExpr("stack(2, a, b, b, a) AS (class_id, partner)")
        neighbour_sizes = select(
            attach(adjacency, class_sizes, ["class_id"]), "partner", "links"
        )
        degrees = aggregate(
            class_sizes.union(neighbour_sizes), ["class_id"], n_links="sum(links) - 1"
        )
        members = attach(join.classes, degrees, ["class_id"]).select(
            "doc_id", "n_shingles", "class_id", "n_links"
        )
        return pairs, output_dir.save(members)


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the lowest-id document in each group, preserving all columns. Rows with a null id pass through."""
    return exclude_documents(
        documents,
        find_near_duplicate_groups(documents, width, threshold).where(
            "doc_id != component_id"
        ),
    )


class _SimilarityJoin:
    """Materialised intermediate results of a similarity join.

    Attributes:
        classes: Each document with its ``n_shingles`` and ``class_id``.
        candidates: Representatives that belong to a bucket, each with its cluster's ``hub``:
            the most central of its buckets' centres.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        threshold: float,
        cell_documents: int,
        scratch: ScratchDir,
    ):
        self._bands = SizeBands(threshold)
        self._cell_documents = cell_documents
        self._scratch = scratch
        texts = select_texts_with_ids(documents)
        summaries = texts.mapInArrow(
            partial(_summarise, bands=self._bands, width=width), _SUMMARY_SCHEMA
        )
        summaries, metrics = scratch.save_measured(
            get_latest_records(summaries, ["doc_id"], _DIGEST_COLUMNS),
            signatures="coalesce(sum(signatures[0] + signatures[1]), 0)",
        )
        class_ids = aggregate(
            summaries.where("n_shingles > 0"), _DIGEST_COLUMNS, class_id="min(doc_id)"
        )
        labelled = attach(summaries, class_ids, _DIGEST_COLUMNS, "left").withColumn(
            "class_id", F.coalesce("class_id", "doc_id")
        )
        self.classes = scratch.save(labelled)

        representatives = self.classes.where("doc_id = class_id")
        occurrences = find_shared_signatures(
            texts, self._bands, width, metrics["signatures"]
        )
        self._buckets = build_candidate_buckets(occurrences, representatives, scratch)
        hubs = aggregate(self._buckets, ["doc_id"], hub="min(centre).doc_id")
        self.candidates = hubs.join(
            representatives.select("doc_id", "n_shingles", "high"), "doc_id"
        )
        candidate_texts = join_without_sort(texts, self.candidates, "doc_id")
        self._sets = scratch.save(
            candidate_texts.mapInArrow(
                partial(_with_shingles, width=width), _SHINGLE_SET_SCHEMA
            )
        )

    def candidates_with_hubs_verified(self) -> DataFrame:
        """Return the candidates with ``at_hub``, which is true for a cluster's hub and documents similar to it."""
        hubs = select(self._sets, hub="doc_id", hub_shingles="shingles")
        numerator = self._bands.shared
        denominator = self._bands.of
        scaled_overlap = f"size(array_intersect(shingles, hub_shingles)) * {denominator + numerator}L"
        is_similar = f"{scaled_overlap} >= (bigint(size(shingles)) + size(hub_shingles)) * {numerator}"
        paired = attach(self._sets, hubs, ["hub"])
        return self._scratch.save(
            select(
                paired, "doc_id", "hub", n_shingles="size(shingles)", at_hub=is_similar
            )
        )

    def compare(self, candidates: DataFrame, spanning: bool) -> DataFrame:
        """Return edges ``a``, ``b``, ``jaccard`` from all tiles; if ``spanning``, only a spanning forest per tile."""
        bands = self._bands
        # The merge hint stops Spark from broadcasting the tile assignments, whose size it cannot estimate.
        tiled_sets = attach(
            self._seats(candidates), self._sets.drop("hub").hint("merge"), ["doc_id"]
        )
        return tiled_sets.groupBy("tile").applyInArrow(
            lambda tile: _compare_tile(tile, bands, spanning),
            "a long, b long, jaccard double",
        )

    def _seats(self, candidates: DataFrame) -> DataFrame:
        """Assign each candidate to its tiles as a row, a column or both."""
        n_cells = f"greatest(ceil(count(*) / {self._cell_documents}), ceil(sum(n_shingles) / {_MAX_CELL_SHINGLES}))"
        clusters = aggregate(
            candidates, ["hub", "at_hub"], cells=f"least({n_cells}, count(*))"
        )
        clustered = attach(candidates, clusters, ["hub", "at_hub"])
        members = self._scratch.save(
            select(
                self._buckets.join(clustered, "doc_id"),
                "bucket",
                "doc_id",
                cluster="struct(hub, at_hub, cells)",
            )
        )
        bucket_clusters = select(members, "bucket", other="cluster").distinct()
        comparisons = attach(members, bucket_clusters, ["bucket"]).where(
            "other != cluster OR NOT cluster.at_hub"
        )
        exploded = select(
            comparisons.drop("bucket").distinct(),
            "*",
            other_cell="explode(sequence(0L, other.cells - 1))",
        )
        cell_pairs = select(
            exploded,
            "doc_id",
            here="array(cluster.hub, bigint(cluster.at_hub), pmod(xxhash64(doc_id), cluster.cells))",
            there="array(other.hub, bigint(other.at_hub), other_cell)",
        )
        tile_key = "concat(least(here, there), greatest(here, there))"
        return select(
            cell_pairs,
            "doc_id",
            tile=tile_key,
            is_row="here <= there",
            is_column="here >= there",
        )


def _summarise(batches: Batches, bands: SizeBands, width: int) -> Batches:
    for batch in split_batches(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        high, low = sets.digests()
        even, odd = (bands.signatures(sets, parity) for parity in (0, 1))
        list_lengths = np.full(len(batch), 2)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "high": high.view(np.int64),
                "low": low.view(np.int64),
                "signatures": to_list_array(
                    np.column_stack([even.counts, odd.counts]).ravel(), list_lengths
                ),
                "spare": to_list_array(
                    np.column_stack([even.spare, odd.spare]).ravel(), list_lengths
                ),
            }
        )


def _with_shingles(batches: Batches, width: int) -> Batches:
    """Compute each candidate's shingle set. For rows sharing an id, keep only text that matches the summary digest."""
    for batch in split_batches(batches, "text"):
        sets = shingle_sets(batch["text"], width)
        shingles = to_list_array(sets.members.view(np.int64), sets.sizes)
        matches_digest = sets.digests()[0].view(np.int64) == batch["high"].to_numpy()
        yield batch.select(["doc_id", "hub"]).append_column(
            "shingles", shingles
        ).filter(matches_digest)


def _compare_tile(tile: pa.Table, bands: SizeBands, spanning: bool) -> pa.Table:
    ids, first_rows = np.unique(tile["doc_id"].to_numpy(), return_index=True)
    tile = tile.take(first_rows)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    sets = PackedSets(
        pc.list_flatten(tile["shingles"]).to_numpy().view(np.uint64), sizes
    )
    shingles = np.split(sets.members, np.cumsum(sizes)[:-1])
    sketches = compact_sketches(sets)
    is_column = tile["is_column"].to_numpy()
    columns = np.flatnonzero(is_column)
    component = np.arange(len(ids))
    edges = []

    for row in np.flatnonzero(tile["is_row"].to_numpy()):
        candidates = columns[columns > row] if is_column[row] else columns
        max_distances = bands.max_distance(sizes[row], sizes)
        for col in candidates[
            hamming_distances(sketches[row], sketches[candidates])
            <= max_distances[candidates]
        ]:
            if spanning and component[col] == component[row]:
                continue
            overlap = len(
                np.intersect1d(shingles[row], shingles[col], assume_unique=True)
            )
            union_size = sizes[row] + sizes[col] - overlap
            if union_size - overlap <= max_distances[col]:
                component[component == component[col]] = component[row]
                edges.append(
                    {
                        "a": ids[min(row, col)],
                        "b": ids[max(row, col)],
                        "jaccard": overlap / union_size,
                    }
                )
    return pa.Table.from_pylist(
        edges, pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
    )
