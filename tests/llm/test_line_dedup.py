"""Test line deduplication against a reference implementation that tracks first occurrences."""

import random
import string

from shredline.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    assign_random_ids,
    random_text,
)
from tests.plans import plan_of

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def run_line_dedup(spark, rows):
    df = make_documents_df(spark, rows)
    return apply_bitmaps(df, compute_keep_bitmaps(df)).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def reference_line_dedup(rows):
    first_doc_ids = {}
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(_LOWER) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_keeps_line_only_in_first_document_regardless_of_frequency(spark):
    rng = random.Random(1)
    pool = [random_text(rng, rng.randint(1, 4)) for _ in range(300)] + [
        "All rights reserved"
    ] * 200
    pool += [
        " ALL rights reserved\r",
        "",
        "123456789",
        "1234567890",
        "😀" * 9,
        "😀" * 10,
        "É" * 10,
        "é" * 10,
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(400)]
    rows = assign_random_ids(
        [
            *texts,
            "\n".join(rng.choices(pool, k=30_000)),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ]
    )
    assert_rows(run_line_dedup(spark, rows), reference_line_dedup(rows))


def test_bitmap_run_length_encodes_kept_lines(spark):
    shared_line = "a line that both have"
    rows = [
        (1, f"{shared_line}\n{shared_line}"),
        (2, f"a\nb\n{shared_line}\n{shared_line}\nc"),
        (3, shared_line),
    ]
    bitmaps = dict(
        collect_rows(
            compute_keep_bitmaps(make_documents_df(spark, rows)).select(
                "doc_id", "keep_runs"
            )
        )
    )
    assert {
        doc_id: [tuple(run.values()) for run in runs]
        for doc_id, runs in bitmaps.items()
    } == {
        1: [(0, 2)],
        2: [(0, 2), (4, 1)],
        3: [],
    }


def test_duplicate_rows_count_as_one_document_and_null_ids_are_dropped(spark):
    line = "long enough to count"
    rows = [(None, line), (1, line), (1, line), (2, line)]
    assert_rows(
        run_line_dedup(spark, rows), [(1, 1, 0, line), (1, 1, 0, line), (2, 1, 1, "")]
    )


def test_different_texts_with_same_id_keep_their_unique_lines(spark):
    line = "long enough to count"
    rows = [(1, line), (2, f"{line}\n{line}"), (2, f"{line}\nits own")]
    assert_rows(
        run_line_dedup(spark, rows),
        [(1, 1, 0, line), (2, 2, 1, line), (2, 2, 1, "its own")],
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []).isEmpty()


def test_plan_range_partitions_hashes_once_without_python_udfs(spark):
    plan = plan_of(run_line_dedup(spark, [(1, "some line of text")]))
    assert plan.count("rangepartitioning") == 1 and "WindowGroupLimit" in plan
    assert "Python" not in plan and "InArrow" not in plan
