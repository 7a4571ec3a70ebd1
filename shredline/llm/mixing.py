"""Interleave sources according to target weights, keeping every prefix of the mix balanced.

Each source's documents are shuffled, concatenated and split into fixed-size token blocks; an
upsampled source is reshuffled for each epoch. The mix is a sequence of slots with one block each.
Slot ``i`` maps to the van der Corput point ``reverse_bits(i)`` and is assigned to the source whose
cumulative weight interval contains that point. A source's ``k``-th slot holds its ``k``-th block.

With weights expressed in blocks, the points are a permutation of the integers below a power of
two. Each source therefore gets its exact block count, and any prefix of ``n`` slots is within
``O(log n)`` blocks of the weights. Slot ranks are computed with bit arithmetic, so no source is
ever sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredline.llm.documents import (
    join_without_sort,
    coalesce_empty,
    unique_column_name,
    word_count,
)
from shredline.operators.frames import aggregate, attach, select
from shredline.operators.windows import with_preceding_aggregates
from shredline.sinks.folders import ScratchDir

_POINTS_PER_CHUNK = 256
_SHARD_BITS = 12


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    Attributes:
        sizes: ``doc_id``, ``source`` and ``size`` of every document.
        sources: ``source``, ``source_size``, ``weight`` and ``target``.
        pieces: Token spans, to be read in ``position`` and ``block_offset`` order. Each covers
            ``length`` tokens from token ``start`` of ``doc_id`` and has a ``source`` and ``epoch``.
            Positions are zero-based block indices. Only a source's last block may be partial.
    """

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and ``taken`` tokens, including repeats."""
        tokens_read = aggregate(self.pieces, ["doc_id"], taken="sum(length)")
        joined = attach(
            self.sizes.join(tokens_read, "doc_id", "left"), self.sources, ["source"]
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return each document, with all its columns, once for every time the mix reads it.

        The document truncated at a source's target is included if at least half of it is read.
        Documents with no tokens or a null id belong to no block and are excluded.
        """
        repeats_col = unique_column_name(documents, "reads")
        row_number_col = unique_column_name(documents, "read")
        tokens_read = aggregate(self.pieces, ["doc_id"], taken="sum(length)").join(
            self.sizes, "doc_id"
        )
        repeat_counts = select(
            tokens_read,
            "doc_id",
            **{repeats_col: "int((2 * taken + size) div (2 * size))"},
        )
        joined = join_without_sort(documents, repeat_counts, "doc_id")
        numbered = joined.withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
        )
        repeated = numbered.withColumn(
            row_number_col,
            F.explode(F.array_repeat(row_number_col, F.col(repeats_col))),
        )
        return repeated.where(F.col(row_number_col) == 1).to(documents.schema)


def document_sizes(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in tokens (word count by default).

    Null sizes become 0. Rows with a null id are dropped, and duplicate ids keep the largest row.
    """
    size = (
        word_count(coalesce_empty("text"))
        if size is None
        else F.coalesce(size, F.lit(0)).cast("long")
    )
    sizes = documents.where("doc_id IS NOT NULL").select(
        "doc_id", "source", size.alias("size")
    )
    deduplicated = aggregate(sizes, ["doc_id"], largest="max(struct(size, source))")
    return ScratchDir.until_exit(documents.sparkSession).save(
        deduplicated.select("doc_id", "largest.source", "largest.size")
    )


def cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each ``source`` round-robin, ordering sources by code point with null last."""
    scratch = ScratchDir.until_exit(sizes.sparkSession)
    sources, num_sources = scratch.save_counted(
        sizes.selectExpr("source", "source IS NULL AS unnamed").distinct()
    )
    ranked = _with_prefix_sums(
        sources, ["unnamed", "source"], num_sources, scratch, rank="1"
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(weight_cycle)).cast("int")).alias("weight"),
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix in which every source contributes its target, rounded to whole tokens.

    The token budget is allocated in proportion to the weights. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed until no source exceeds
    its cap. Null is treated as a regular source, and sources without a positive weight contribute
    nothing. The plan depends only on the seed and the data, not on row order or partitioning.

    Args:
        sizes: The result of :func:`document_sizes`.
        weights: One row of ``source`` and ``weight`` for each source.
        budget_share: Size of the mix as a fraction of the total token count.
        max_epochs: Maximum number of times a document may be read.
        block_tokens: Number of tokens read from a source at a time.
        seed: Random seed for shuffling documents.
    """
    scratch = ScratchDir.until_exit(sizes.sparkSession)
    sources, num_sources = _compute_targets(
        sizes, weights, budget_share, max_epochs, scratch
    )
    quotas = select(sources, "*", quota="bigint(round(target))")
    block_counts = select(
        quotas, "*", blocks=f"(quota + {block_tokens - 1}) div {block_tokens}"
    )
    cumulative = _with_prefix_sums(
        block_counts, ["source"], num_sources, scratch, first_point="blocks"
    )
    source_plan, metrics = scratch.save_measured(
        cumulative, blocks="coalesce(sum(blocks), 0)"
    )
    active_sources = source_plan.where("blocks > 0")
    blocks = _split_into_blocks(
        _build_shuffled_stream(sizes, active_sources, seed, scratch), block_tokens
    )
    # Materialize the schedule, or Spark would estimate it to be as small as the sources and broadcast it.
    schedule = scratch.save(_schedule_blocks(active_sources, metrics["blocks"]))
    spans = attach(blocks, schedule, ["source", "block"])
    return Mix(
        sizes,
        source_plan.select("source", "source_size", "weight", "target"),
        spans.select(
            "position", "block_offset", "source", "epoch", "doc_id", "start", "length"
        ),
    )


def _with_prefix_sums(
    sources: DataFrame,
    order_by: Sequence[str],
    num_sources: int,
    scratch: ScratchDir,
    **sums: str,
) -> DataFrame:
    """Add an exclusive prefix sum over the ordered sources for each expression in ``sums``."""
    aggregates = {name: ("sum", expression) for name, expression in sums.items()}
    single_group = select(sources, "*", _all="true")
    summed = with_preceding_aggregates(
        single_group,
        aggregates,
        by=["_all"],
        order=order_by,
        scratch=scratch,
        at_most=num_sources,
    )
    return summed.drop("_all").fillna(0, list(sums))


def _compute_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    scratch: ScratchDir,
) -> tuple[DataFrame, int]:
    """Return the sources with their token targets, and the number of sources.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Capping any prefix
    of that order gives a candidate tokens-per-weight rate for the rest; the correct rate is the maximum.
    """
    source_sizes = aggregate(sizes, ["source"], source_size="sum(size)")
    weighted = attach(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    )
    columns = {
        "weight": "greatest(double(weight), 0d)",
        "ceiling": f"double(source_size * {max_epochs})",
    }
    sources, metrics = scratch.save_measured(
        select(weighted, "source", "source_size", **columns),
        sources="count(*)",
        tokens="coalesce(sum(source_size), 0)",
    )
    active_sources = select(
        sources.where("weight > 0"), "*", lateness="-ceiling / weight"
    )
    cumulative = _with_prefix_sums(
        active_sources,
        ["lateness", "source"],
        metrics["sources"],
        scratch,
        later_weight="weight",
        later_ceiling="ceiling",
    )
    total_capacity = (
        sources.where("weight > 0")
        .agg(F.coalesce(F.sum("ceiling"), F.lit(0.0)))
        .first()[0]
    )
    remaining_budget = (
        F.lit(budget_share * metrics["tokens"] - total_capacity)
        + F.col("ceiling")
        + F.col("later_ceiling")
    )
    tokens_per_weight = (
        cumulative.agg(
            F.max(remaining_budget / (F.col("weight") + F.col("later_weight")))
        ).first()[0]
        or 0.0
    )
    return (
        sources.withColumn(
            "target", F.least("ceiling", F.col("weight") * tokens_per_weight)
        ),
        metrics["sources"],
    )


def _build_shuffled_stream(
    sizes: DataFrame, sources: DataFrame, seed: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per document and epoch, with its starting token ``offset`` in the source's stream.

    Each epoch is sharded by the leading bits of the shuffle key, and running totals are computed per shard.
    """
    epochs = F.expr("sequence(0, int((quota - 1) div source_size))")
    doc_epochs = attach(sizes.where("size > 0"), sources, ["source"]).withColumn(
        "epoch", F.explode(epochs)
    )
    keyed = select(
        doc_epochs,
        "doc_id",
        "source",
        "size",
        "quota",
        "epoch",
        key=f"xxhash64({seed}, epoch, doc_id)",
    )
    sharded = scratch.save(
        select(keyed, "*", shard=f"shiftright(key, {64 - _SHARD_BITS})")
    )

    def sum_preceding_tokens(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    shard_keys = ["source", "epoch", "shard"]
    shard_sizes = aggregate(sharded, shard_keys, size="sum(size)")
    shard_offsets = shard_sizes.select(
        *shard_keys,
        sum_preceding_tokens(["source"], ["epoch", "shard"]).alias("shard_offset"),
    )
    local_offsets = sharded.withColumn(
        "offset", sum_preceding_tokens(shard_keys, ["key", "doc_id"])
    )
    return attach(local_offsets, shard_offsets, shard_keys).withColumn(
        "offset", F.col("shard_offset") + F.col("offset")
    )


def _split_into_blocks(stream: DataFrame, block_tokens: int) -> DataFrame:
    """Split the stream's documents into spans at block boundaries, truncating at each source's quota."""
    within_quota = select(
        stream.where("offset < quota"), "*", end="least(offset + size, quota)"
    )
    exploded = select(
        within_quota,
        "*",
        block=f"explode(sequence(offset div {block_tokens}, (end - 1) div {block_tokens}))",
    )
    block_start = F.col("block") * block_tokens
    span_start = F.greatest("offset", block_start)
    return exploded.withColumns(
        {
            "block_offset": span_start - block_start,
            "start": span_start - F.col("offset"),
            "length": F.least("end", block_start + block_tokens) - span_start,
        }
    )


def _schedule_blocks(sources: DataFrame, total_blocks: int) -> DataFrame:
    """Assign a ``position`` in the mix to each ``block`` of each ``source``.

    Bit reversal is its own inverse, so a source's slots are derived from its points without a range
    join. Slots whose points fall outside every weight interval are unused and get no position.
    """
    num_bits = max(1, (total_blocks - 1).bit_length())
    intervals = select(
        sources, "source", "first_point", end_point="first_point + blocks"
    )
    chunks = select(
        intervals,
        "*",
        chunk=f"explode(sequence(first_point, end_point - 1, {_POINTS_PER_CHUNK}))",
    )
    chunk_last_point = f"least(chunk + {_POINTS_PER_CHUNK}, end_point) - 1"
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = select(
        chunks.repartition(num_partitions, "chunk"),
        "*",
        point=f"explode(sequence(chunk, {chunk_last_point}))",
    )
    slots = select(
        points,
        "*",
        slot=f"bigint(conv(reverse(lpad(bin(point), {num_bits}, '0')), 2, 10))",
    )
    rank = f"{_count_earlier_slots_below('end_point', num_bits)} - {_count_earlier_slots_below('first_point', num_bits)}"
    return select(
        slots,
        "source",
        block=rank,
        position=_count_earlier_slots_below(f"{total_blocks}L", num_bits),
    )


def _count_earlier_slots_below(bound: str, num_bits: int) -> str:
    """Build a SQL expression that counts the slots before ``slot`` whose point is below ``bound``.

    Each set bit of the slot corresponds to a run of earlier slots with evenly spaced points,
    starting from the low bits of the current slot's ``point``.
    """
    low_bits = "(point & (shiftleft(1L, bit) - 1))"
    count_in_run = f"shiftright({bound} - {low_bits} + shiftleft(2L, bit) - 1, bit + 1)"
    slot_bit = f"getbit(slot, {num_bits - 1} - bit)"
    return f"aggregate(sequence(0, {num_bits - 1}), 0L, (count, bit) -> count + {slot_bit} * {count_in_run})"
