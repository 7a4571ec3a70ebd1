"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shredline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, assign_random_ids


def colliding(content):
    return (F.char_length(content) % 2).cast("string")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    ("digest", "salts"), [(sha256, 64), (colliding, 3), (colliding, 1)]
)
def test_groups_match_reference_with_skew_and_hash_collisions(spark, digest, salts):
    texts = (
        ["Hot Text", "hot text"] * 150
        + [f"text {i % 200}" for i in range(300)]
        + EDGE_CASE_TEXTS * 2
    )
    rows = assign_random_ids(texts)
    rows += rows[:5]
    assert_rows(
        exact_duplicates(
            make_documents_df(spark, rows), digest=digest, salts=salts
        ).drop("digest"),
        reference_exact_dedup(rows),
    )


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    df = make_documents_df(
        spark,
        [
            (1, "A"),
            (2, "a"),
            (2, "a"),
            (3, None),
            (4, ""),
            (5, "b"),
            (None, "a"),
            (None, "a"),
        ],
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(2, "a"), (4, ""), (5, "b"), (None, "a"), (None, "a")],
    )
    assert_rows(deduped_df.select("repeat", "digest").distinct(), [("extra", "extra")])


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_different_texts_with_same_id_are_grouped_separately_without_data_loss(spark):
    df = make_documents_df(
        spark, [(1, "only here"), *((doc_id, "copied") for doc_id in range(1, 10))]
    ).repartition(10)
    shared_id_df = exact_duplicates(df).where("doc_id = 1")
    assert_rows(shared_id_df.select("keep_id", "group_size"), [(1, 1), (9, 9)])
    deduped_df = drop_exact_duplicates(df).select("doc_id", "text")
    assert_rows(deduped_df, [(1, "only here"), (1, "copied"), (9, "copied")])
