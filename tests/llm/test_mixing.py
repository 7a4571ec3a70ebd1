"""Test token targets against iterative budget redistribution, and the schedule against a van der Corput sequence."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from shredline.llm.mixing import cyclic_weights, document_sizes, mix_sources
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import make_documents_df, random_text

pytestmark = pytest.mark.usefixtures("interpreted")

BLOCK_SIZE = 16
SOURCES = {"B": 3, "a": 150, "b": 30, "empty": 0, "z": 12, "é": 40, None: 25}


def make_corpus():
    rng = random.Random(2)
    texts = [
        (random_text(rng, rng.randint(1, 60)), source)
        for source, count in SOURCES.items()
        for _ in range(count)
    ]
    texts += [
        (None, "empty"),
        (" \n", "empty"),
        ("", "a"),
        (random_text(rng, 2000), "b"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


ROWS = make_corpus()
TOKENS_BY_DOC = {doc_id: len((text or "").split()) for doc_id, text, _ in ROWS}
TOKENS_BY_SOURCE = {
    name: sum(TOKENS_BY_DOC[doc_id] for doc_id, _, source in ROWS if source == name)
    for name in SOURCES
}


def redistribute_budget(weights, budget):
    targets, weights = {}, dict(weights)
    while weights:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source in weights
            if scale * weights[source] > 3 * TOKENS_BY_SOURCE[source]
        ]
        targets |= {
            source: min(scale * weights.pop(source), 3.0 * TOKENS_BY_SOURCE[source])
            for source in capped or list(weights)
        }
    return targets


TARGETS = redistribute_budget(
    zip(SOURCES, cycle((5, 2, 1))), sum(TOKENS_BY_DOC.values())
)
QUOTAS = {source: int(target + 0.5) for source, target in TARGETS.items()}


def run_mix(spark, rows, **options):
    sizes_df = document_sizes(make_documents_df(spark, rows))
    return mix_sources(
        sizes_df,
        cyclic_weights(sizes_df, (5, 2, 1)),
        block_tokens=BLOCK_SIZE,
        **options,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix(spark, ROWS)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(mix.pieces.collect())


def test_each_source_meets_target_and_samples_documents_evenly(mix):
    sampled_tokens = Counter()
    epochs = defaultdict(list)
    usage = mix.usage().collect()
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        TOKENS_BY_DOC.items()
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            TOKENS_BY_SOURCE[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
        epochs[row.source] += [row.taken / row.size] if row.size else []
    assert sampled_tokens == QUOTAS
    assert all(
        max(doc_epochs) - min(doc_epochs) <= 1
        for doc_epochs in epochs.values()
        if doc_epochs
    )


def test_schedule_follows_van_der_corput_order_with_fixed_size_blocks(pieces):
    sorted_sources = [None, *(source for source in SOURCES if source)]
    block_sources = [
        source
        for source in sorted_sources
        for _ in range(-(-QUOTAS[source] // BLOCK_SIZE))
    ]
    bits = (len(block_sources) - 1).bit_length()
    points = (int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(1 << bits))
    expected = [block_sources[point] for point in points if point < len(block_sources)]
    assert {piece.position: piece.source for piece in pieces} == dict(
        enumerate(expected)
    )

    block_sizes = Counter()
    last_positions = {piece.source: piece.position for piece in pieces}
    for piece in pieces:
        assert piece.block_offset == block_sizes[piece.position]
        block_sizes[piece.position] += piece.length
    assert {
        position for position, tokens in block_sizes.items() if tokens != BLOCK_SIZE
    } <= set(last_positions.values())


def test_each_epoch_reads_documents_contiguously_from_start(pieces):
    tokens_read = Counter()
    for piece in pieces:
        assert piece.start == tokens_read[piece.doc_id, piece.epoch]
        tokens_read[piece.doc_id, piece.epoch] += piece.length
    assert sum(
        tokens != TOKENS_BY_DOC[doc_id] for (doc_id, _), tokens in tokens_read.items()
    ) <= len(SOURCES)


def test_plan_depends_on_seed_but_not_row_order_duplicates_or_group_limits(
    spark, pieces, tiny_group_limits
):
    assert (
        sorted(
            run_mix(
                spark, [*ROWS[::-1], *ROWS[:9], (None, "no id", "a")]
            ).pieces.collect()
        )
        == pieces
    )
    assert sorted(run_mix(spark, ROWS, seed=1).pieces.collect()) != pieces


def test_whole_documents_are_repeated_by_rounded_epoch_count(spark, mix):
    df = make_documents_df(spark, [*ROWS, *ROWS[:9]])
    mixed_df = mix.whole_documents(df)
    epochs = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mix.usage().collect()
        if row.size
    }
    assert mixed_df.dtypes == df.dtypes
    expected = [(*row, "extra") for row in ROWS for _ in range(epochs.get(row[0], 0))]
    assert_rows(mixed_df.select("doc_id", "text", "source", "reads"), expected)


def test_oversized_budget_is_capped_and_unweighted_sources_get_zero(spark, mix):
    weight_rows = [("a", 1.0), ("b", 0.0), ("z", 0.1), ("absent", 9.0)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight double")
    targets = dict(
        collect_rows(
            mix_sources(mix.sizes, weights_df, budget_share=50).sources.select(
                "source", "target"
            )
        )
    )
    assert targets == {
        source: 3 * TOKENS_BY_SOURCE[source] * (source in ("a", "z"))
        for source in SOURCES
    }


def test_corpus_without_tokens_has_zero_usage(spark):
    assert_rows(run_mix(spark, [(1, None, None)]).usage(), [(1, 0, 0, 0.0, 0, None)])
