"""Running aggregates that stay distributed under data skew."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredline.functions.sql_text import column_list, quoted
from shredline.operators.frames import aggregate, attach, select, union_all
from shredline.sinks.folders import ScratchDir

MAX_WINDOW_ROWS_KEY = "spark.shredline.maxWindowRows"
_DEFAULT_MAX_WINDOW_ROWS = 1_000_000

Aggregate = tuple[Literal["sum", "min", "max", "bit_xor"], str]


@dataclass(frozen=True)
class GroupSizeSplit:
    """Rows split by group size.

    Attributes:
        small: Rows in groups small enough for a single task.
        large: Rows in oversized groups, or ``None`` if there are none.
        largest: Row count of the largest oversized group.
    """

    small: DataFrame
    large: DataFrame | None = None
    largest: int = 0


def split_by_group_size(
    rows: DataFrame,
    by: Sequence[str],
    limit: int,
    scratch: ScratchDir,
    at_most: int | None = None,
) -> GroupSizeSplit:
    """Separate groups with more than ``limit`` rows from the rest.

    ``at_most`` is a known upper bound on group size. Counting is skipped if that bound is
    within ``limit``.
    """
    if at_most is not None and at_most <= limit:
        return GroupSizeSplit(rows)
    group_sizes = aggregate(rows, by, _size="count(*)").where(f"_size > {limit}")
    large_groups, metrics = scratch.save_measured(group_sizes, largest="max(_size)")
    if metrics["largest"] is None:
        return GroupSizeSplit(rows)
    small, large = (
        attach(rows, large_groups, by, join_type) for join_type in ("anti", "semi")
    )
    return GroupSizeSplit(small, large, metrics["largest"])


def with_preceding_aggregates(
    rows: DataFrame,
    aggregates: Mapping[str, Aggregate],
    *,
    by: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    scratch: ScratchDir,
    at_most: int,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    To get the previous row's value, take the ``max`` of a struct that starts with the order columns.

    Groups of up to ``spark.shredline.maxWindowRows`` rows use a plain window. Larger groups are
    range-partitioned, and each partition is seeded with the aggregate of the preceding partitions.

    Args:
        rows: Input DataFrame.
        aggregates: Maps each new column to an aggregate function and its input SQL expression.
        by: Columns to group by.
        order: Columns to sort by within a group; null is the lowest value.
        descending: Whether to sort in descending order.
        scratch: Scratch directory used to materialize large groups.
        at_most: Upper bound on group size.
    """
    max_window_rows = int(
        rows.sparkSession.conf.get(MAX_WINDOW_ROWS_KEY, str(_DEFAULT_MAX_WINDOW_ROWS))
    )
    agg_funcs = {name: func for name, (func, _) in aggregates.items()}

    def apply_window(
        df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        window = f"""PARTITION BY {column_list(partition_by)} ORDER BY {order_by}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
        return df.withColumns(
            {
                name: F.expr(f"{func}({quoted(name)}) OVER ({window})")
                for name, func in agg_funcs.items()
            }
        )

    order_by = ", ".join(quoted(name) + " DESC" * descending for name in order)
    inputs = select(rows, "*", **{name: expr for name, (_, expr) in aggregates.items()})
    split = split_by_group_size(inputs, by, max_window_rows, scratch, at_most)
    result = apply_window(split.small, by, order_by)
    if split.large is None:
        return result

    sort_keys: list[Column] = [
        F.desc(name) if descending else F.asc(name) for name in order
    ]
    repartitioned = split.large.repartitionByRange(*by, *sort_keys)
    partitioned_rows = scratch.save(
        select(repartitioned, "*", _slice="spark_partition_id()", _is_row="true")
    )
    partition_totals = aggregate(
        partitioned_rows,
        [*by, "_slice"],
        **{name: f"{func}({quoted(name)})" for name, func in agg_funcs.items()},
    )
    seed_rows = select(
        apply_window(partition_totals, by, "_slice"), "*", _is_row="false"
    )
    large_result = apply_window(
        union_all([partitioned_rows, seed_rows]),
        [*by, "_slice"],
        f"_is_row, {order_by}",
    )
    return result.unionByName(large_result.where("_is_row").drop("_slice", "_is_row"))
