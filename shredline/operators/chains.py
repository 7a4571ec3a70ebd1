"""Traversal of linked rows, for chains of any length.

Both implementations use pointer jumping: each row's 1-step successor gives its 2-, 4- and 8-step
successors, so a chain of n rows takes log n iterations. Short chains are traversed within a
single array, long chains with self-joins.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from shredline.functions.sql_text import column_list
from shredline.operators.frames import aggregate, attach, evaluate_once, select
from shredline.operators.windows import split_by_group_size
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir

MAX_CHAIN_ROWS_KEY = "spark.shredline.maxChainRows"
_DEFAULT_MAX_CHAIN_ROWS = 50_000


def follow_links(
    nodes_df: DataFrame, by: Sequence[str], scratch: ScratchDir, at_most: int
) -> DataFrame:
    """Return the rows on the path from each group's start node.

    The path ends at a row whose link is null, matches no node, or points to a visited node.
    A group is only collected into one task if it has at most ``spark.shredline.maxChainRows`` rows.

    Args:
        nodes_df: Rows with ``node`` (non-null, unique within the group), ``link`` (the next
            node) and ``is_start`` (true for at most one row per group).
        by: The grouping columns, which must be non-null.
        scratch: Scratch directory for the intermediate results of long chains.
        at_most: An upper bound on the group size.

    Returns:
        The visited rows, with ``step`` (zero-based position), ``last`` (a struct of the path's
        last row) and ``loops`` (whether that row links back into the path, forming a cycle).
    """
    max_chain_rows = int(
        nodes_df.sparkSession.conf.get(MAX_CHAIN_ROWS_KEY, str(_DEFAULT_MAX_CHAIN_ROWS))
    )
    split = split_by_group_size(nodes_df, by, max_chain_rows, scratch, at_most)
    path_df = _follow_in_arrays(split.small, by)
    if split.large is None:
        return path_df
    return path_df.unionByName(
        _follow_by_joins(scratch.save(split.large), by, scratch, split.largest)
    )


# Descending powers of two, from the largest not exceeding the array size down to 1.
_STRIDES = (
    "transform(sequence(length(bin(size(_hops))) - 1, 0), bit -> shiftleft(1, bit))"
)

# The index of each row's successor, found by binary search in the sorted array.
_SUCCESSORS = """transform(_hops, hop -> aggregate(
    _strides,
    1,
    (place, stride) -> IF(get(_hops, place + stride - 1).node <= hop.link, place + stride, place),
    place -> IF(get(_hops, place - 1).node = hop.link, place - 1, NULL)
))"""

# The indices visited from the start node. Steps past the end yield nulls and cycles yield
# duplicates, so both are removed.
_PATH = """aggregate(
    _strides,
    named_struct('path', array(int(array_position(_hops.is_start, true)) - 1), 'jump', _successors),
    (walk, stride) -> named_struct(
        'path', concat(walk.path, transform(walk.path, place -> get(walk.jump, place))),
        'jump', transform(walk.jump, place -> get(walk.jump, place))
    ),
    walk -> filter(array_distinct(walk.path), place -> place >= 0)
)"""


def _hop_struct(nodes_df: DataFrame, by: Sequence[str]) -> str:
    """Build a struct expression of the non-grouping columns that sorts by ``node``."""
    return f"struct(node, {column_list(name for name in nodes_df.columns if name not in (*by, 'node'))})"


def _follow_in_arrays(nodes_df: DataFrame, by: Sequence[str]) -> DataFrame:
    groups_df = aggregate(
        nodes_df, by, _hops=f"sort_array(collect_list({_hop_struct(nodes_df, by)}))"
    )
    groups_df = evaluate_once(groups_df, *by, "_hops", _strides=_STRIDES)
    groups_df = evaluate_once(
        groups_df, *by, "_hops", "_strides", _successors=_SUCCESSORS
    )
    groups_df = evaluate_once(groups_df, *by, "_hops", "_successors", _path=_PATH)
    paths_df = evaluate_once(
        groups_df,
        *by,
        _visits="transform(_path, place -> _hops[place])",
        last="get(_hops, try_element_at(_path, -1))",
        loops="get(_successors, try_element_at(_path, -1)) IS NOT NULL",
    )
    visited_df = paths_df.selectExpr(
        *by, "posexplode(_visits) AS (step, _hop)", "last", "loops"
    )
    return visited_df.select(*by, "_hop.*", "step", "last", "loops")


def _follow_by_joins(
    nodes_df: DataFrame, by: Sequence[str], scratch: ScratchDir, max_group_size: int
) -> DataFrame:
    """Traverse long chains by doubling the known path and self-joining the jump table on each iteration."""
    join_keys = [*by, "node"]
    path_df = select(nodes_df.where("is_start"), *join_keys, step="0")
    jumps_df = select(nodes_df.where("link IS NOT NULL"), *join_keys, _to="link")
    for iteration in range(1, max_group_size.bit_length() + 1):
        reached_df = select(
            path_df.join(jumps_df, join_keys),
            *by,
            node="_to",
            step=f"step + {2 ** (iteration - 1)}",
        )
        extended_path_df = aggregate(
            path_df.unionByName(reached_df), join_keys, step="min(step)"
        )
        next_jumps_df = select(jumps_df, *by, "_to", _via="node")
        doubled_jumps_df = attach(
            select(jumps_df, *join_keys, _via="_to"), next_jumps_df, [*by, "_via"]
        )
        (path_df, metrics), jumps_df = run_concurrently(
            scratch.spark,
            [
                partial(
                    scratch.save_measured,
                    extended_path_df,
                    steps="coalesce(max(step), 0) + 1",
                ),
                partial(scratch.save, doubled_jumps_df.drop("_via")),
            ],
        )
        if metrics["steps"] < 2**iteration:
            break
    visited_df = scratch.save(nodes_df.join(path_df, join_keys))
    tails_df = select(
        aggregate(visited_df, by, last=f"max_by({_hop_struct(nodes_df, by)}, step)"),
        "*",
        node="last.link",
    )
    tails_df = tails_df.join(visited_df.select(*join_keys, "step"), join_keys, "left")
    tails_df = select(tails_df, *by, "last", loops="step IS NOT NULL")
    return attach(visited_df, tails_df, by)
