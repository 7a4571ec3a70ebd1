"""Test the corpus jobs and pipeline on the sample tables."""

import hashlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from shredline.llm import jobs, statements
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_parquet_rows
from tests.llm.test_jaccard_join import (
    brute_force_similar_pairs,
    reference_connected_components,
    shingles,
)
from tests.running import started_jobs

EXPECTED_SCHEMAS = {
    jobs.deduplicate_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    jobs.group_near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint",
    jobs.tokenize_corpus: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.format_chats: "conv_id bigint, part bigint, n_turns bigint, text string, "
    "trained_spans array<struct<start:bigint,end:bigint>>, n_copies bigint",
    jobs.score_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.archive_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint",
    jobs.find_exact_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    jobs.mix_corpus: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
    jobs.extract_articles: "page_id bigint, url string, text string, n_chars bigint",
}
STATEMENTS = {
    jobs.deduplicate_lines: statements.LINE_DEDUP_SQL,
    jobs.group_near_duplicates: statements.NEAR_DUPLICATE_GROUPS_SQL,
    jobs.find_exact_duplicates: statements.EXACT_DUPLICATES_SQL,
}


def parametrize_jobs(*selected_jobs):
    return pytest.mark.parametrize("job", selected_jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def corpus_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="module")
def started(request, spark, corpus_dir):
    with started_jobs(request, lambda job: job(spark, corpus_dir)) as futures:
        yield futures


@parametrize_jobs(*EXPECTED_SCHEMAS)
def test_job_output_matches_expected_schema(job, started):
    assert (
        ", ".join(map(" ".join, started[job].result().dtypes)) == EXPECTED_SCHEMAS[job]
    )


@parametrize_jobs(*STATEMENTS)
def test_job_output_matches_reference_sql(job, started, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_rows(started[job].result(), connection.sql(STATEMENTS[job]).fetchall())


@pytest.mark.parametrize(("tables", "accuracy"), [("sf0.01", 0.96), ("sf0.1", 0.985)])
def test_toxicity_model_meets_held_out_accuracy_threshold(
    spark, sample_dir, tables, accuracy
):
    data_dir = str(Path(sample_dir).with_name(tables))
    predictions = dict(
        collect_rows(
            jobs.score_toxicity(spark, data_dir)
            .where("held_out")
            .select("doc_id", "predicted")
        )
    )
    labels = [
        (doc_id, toxic)
        for doc_id, toxic in read_parquet_rows(data_dir, "labels", "doc_id", "toxic")
        if doc_id in predictions
    ]
    assert (
        sum(predictions[doc_id] == toxic for doc_id, toxic in labels)
        >= accuracy * len(labels)
        > 50
    )


@parametrize_jobs(jobs.tokenize_corpus)
def test_tokenization_round_trips_every_text(job, started, corpus_dir):
    texts = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert_rows(started[job].result().select("doc_id", "decoded_sha256"), expected)


def run_pipeline_stages(spark, scratch, df, data_dir):
    """Run the stages in order and return a Counter of output document ids for each stage."""
    stage_id_counts, input_dtypes = [], df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = scratch.save(stage(spark, df, data_dir))
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in collect_rows(df.select("doc_id")))
        )
    return stage_id_counts


def test_each_stage_processes_previous_stage_output(
    spark, scratch, sample_dir, corpus_dir
):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text", "source")
    rows += [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1000)]
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    df = make_documents_df(spark, [*rows, *rows[:20], (None, "no id", None)])
    non_toxic, exact_deduped, near_deduped, mixed, tokenized = run_pipeline_stages(
        spark, scratch, df, corpus_dir
    )

    labels = read_parquet_rows(sample_dir, "labels", "doc_id", "toxic")
    assert sum(
        (doc_id in non_toxic) != toxic for doc_id, toxic in labels
    ) >= 0.96 * len(labels)
    max_id_by_text = {
        texts[doc_id].encode().lower(): doc_id
        for doc_id in sorted(non_toxic.keys() - {None})
    }
    assert exact_deduped == Counter([None, *max_id_by_text.values()])
    sets = {doc_id: shingles(texts[doc_id]) for doc_id in max_id_by_text.values()}
    assert (
        near_deduped
        == Counter(
            {
                None,
                *reference_connected_components(
                    sets, brute_force_similar_pairs(sets, 0.8)
                ).values(),
            }
        )
        != exact_deduped
    )
    assert mixed.keys() < near_deduped.keys() and set(mixed.values()) == {1, 2, 3}
    assert tokenized == mixed


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens_df.columns == ["doc_id", "source", "n_tokens", "ids", "decoded_sha256"]
        and tokens_df.isEmpty()
    )
