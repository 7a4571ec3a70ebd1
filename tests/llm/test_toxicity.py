"""Tests for the toxicity classifier on held-out documents. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shredline.llm.subwords import build_bags
from shredline.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, table

INSULTS = ["blorptastic", "snarglefink", "wämpeldorf"]


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def make_text(rng, insults):
    words = random_text(rng, rng.randint(40, 120)).split() + insults
    return " ".join(rng.sample(words, len(words)))


def make_examples(count, seed):
    rng = random.Random(seed)
    return [
        (doc_id, make_text(rng, rng.choices(INSULTS, k=2) if doc_id % 8 == 0 else []))
        for doc_id in range(count)
    ]


def fit_model(spark, rows, **limits):
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]
    edge_case_labels = [(None, 1), (1, None), (10**9, 1), *labels[:20]]
    return fit_toxicity(
        make_documents_df(spark, [*rows, *rows[:20], (None, "x")]),
        make_labels_df(spark, labels + edge_case_labels),
        **limits,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_examples(600, seed=1), max_clean=300)


def test_drops_only_toxic_held_out_documents(spark, model):
    rows = make_examples(200, seed=2)
    df = make_documents_df(spark, rows)
    clean_df = drop_toxic(df, model)
    assert clean_df.dtypes == df.dtypes
    assert_rows(
        clean_df.select("doc_id", "score"),
        [(doc_id, "extra") for doc_id, _ in rows if doc_id % 8],
    )


def test_detects_unseen_misspellings(model):
    rng = random.Random(3)
    texts = [
        make_text(rng, [word] * 4)
        for word in ("blorptastik", "SNARGLEFINKS!", "wämpeld0rf", "harmlessness")
    ]
    assert (model.probabilities(pa.array(texts)) >= 0.5).tolist() == [
        True,
        True,
        True,
        False,
    ]


def test_short_texts_are_flagged_for_insults_but_not_incidental_ngram_overlap(model):
    texts = [
        "blorptastic snarglefink",
        "blot",
        "snack",
        "sink",
        "wämpeldorf, wämpeldorf!",
    ]
    assert (model.probabilities(pa.array(texts)) >= 0.5).tolist() == [
        True,
        False,
        False,
        False,
        True,
    ]


def test_detects_toxicity_at_end_of_long_text(model):
    prefix = random_text(random.Random(4), 300_000)
    scores = model.probabilities(
        pa.array([prefix, f"{prefix} {' '.join(INSULTS * 3000)}"])
    )
    assert (scores >= 0.5).tolist() == [False, True]


def test_edge_case_texts_are_clean_and_scores_are_batch_independent(spark, model):
    scored_df = make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))).select(
        "doc_id", toxicity_score(model)
    )
    unbatched_scores = [
        model.probabilities(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS
    ]
    assert [score for _, score in sorted(collect_rows(scored_df))] == pytest.approx(
        unbatched_scores, rel=1e-4
    )
    assert all(0 <= score < 0.5 for score in unbatched_scores)


def test_training_is_independent_of_row_order(spark):
    rows = make_examples(200, seed=1)
    forward, backward = (
        fit_model(spark, order, max_clean=80, max_bytes=40_000)
        for order in (rows, rows[::-1])
    )
    assert (
        np.array_equal(forward.embeddings, backward.embeddings)
        and forward.embeddings.size
    )


def test_untrained_model_drops_no_documents(spark):
    untrained = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert (
        drop_toxic(
            make_documents_df(spark, [(1, INSULTS[0]), (2, None)]), untrained
        ).count()
        == 2
    )
    assert drop_toxic(make_documents_df(spark, []), untrained).isEmpty()


def test_subword_mean_pooling_and_gradients_match_matrix_products():
    bags = build_bags(pa.array(["Cat, cat dogs", None, "é"]), 64)
    rng = np.random.default_rng(0)
    matrix = bags.columns(np.arange(64))
    values = rng.random(64)
    errors = rng.random(3)
    assert bags.subwords_per_word.tolist() == [7, 11, 1, 2]
    assert matrix.sum(axis=1) == pytest.approx([1, 1, 1])
    assert bags.mean(values) == pytest.approx(matrix @ values, rel=1e-5)
    assert bags.spread(errors, 64) == pytest.approx(errors @ matrix, rel=1e-5)
