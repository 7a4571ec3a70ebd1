"""Tests that window aggregates and chain traversal give the same results whether or not a group fits in one task."""

import random

import pyarrow as pa

from shredline.operators.chains import follow_links
from shredline.operators.windows import split_by_group_size, with_preceding_aggregates
from tests.comparing import assert_rows


def create_dataframe(spark, column_names, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def test_only_groups_over_size_limit_are_split_out(spark, scratch):
    df = create_dataframe(
        spark, "key", [("hot",)] * 5 + [(None,)] * 4 + [("cold",)] * 3
    )
    split = split_by_group_size(df, ["key"], 3, scratch, at_most=12)
    assert_rows(split.small, [("cold",)] * 3)
    assert (split.large.count(), split.largest) == (9, 5)
    assert split_by_group_size(df, ["key"], 5, scratch, at_most=12).large is None


def test_running_aggregates_cover_exactly_the_preceding_rows(
    spark, scratch, any_group_size
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, str(index % 60)]),
            index,
            rng.choice([None, index % 17]),
        )
        for index in range(300)
    ]
    aggregates = {
        "total": ("sum", "value"),
        "least": ("min", "value"),
        "greatest": ("max", "value"),
    }
    for descending in (False, True):
        expected = []
        for key, index, value in rows:
            preceding_rows = rows[index + 1 :] if descending else rows[:index]
            window_values = [
                v for k, _, v in preceding_rows if k == key and v is not None
            ]
            expected.append(
                (
                    key,
                    index,
                    value,
                    *(
                        agg(window_values) if window_values else None
                        for agg in (sum, min, max)
                    ),
                )
            )
        actual_df = with_preceding_aggregates(
            create_dataframe(spark, "key at value", rng.sample(rows, len(rows))),
            aggregates,
            by=["key"],
            order=["at"],
            descending=descending,
            scratch=scratch,
            at_most=len(rows),
        )
        assert_rows(actual_df, expected)


def test_follow_links_stops_at_chain_end_or_cycle(spark, scratch, any_group_size):
    rng = random.Random(2)
    graphs = [
        {node: node + 1 for node in range(size)} for size in (1, 2, 4, 5, 8, 9, 64, 130)
    ]
    graphs += [
        {node: (node + 1) % size for node in range(size)} for size in (1, 4, 8, 33)
    ]
    graphs += [
        {node: rng.choice([None, *range(size + 1)]) for node in range(size)}
        for size in range(1, 40)
    ]
    graphs += [{node: node + 1 for node in range(1, size)} for size in (3, 9)]
    nodes, expected = [], []
    for graph_id, links in enumerate(graphs):
        nodes += [(graph_id, node, link, node == 0) for node, link in links.items()]
        path, node = [], 0
        while node in links and node not in path:
            path.append(node)
            node = links[node]
        expected += [
            (graph_id, visited, step, path[-1], node in path)
            for step, visited in enumerate(path)
        ]
    nodes_df = create_dataframe(
        spark, "graph node link is_start", rng.sample(nodes, len(nodes))
    )
    actual_df = follow_links(nodes_df, ["graph"], scratch, at_most=len(nodes))
    assert_rows(
        actual_df.select("graph", "node", "step", "last.node", "loops"), expected
    )
