"""Tests that the final warehouse state does not depend on how responses are batched or where a load fails."""

import random
from dataclasses import replace

import pytest

from shredline import (
    Backlog,
    Landing,
    Load,
    LookupPaging,
    Model,
    OffsetPaging,
    load_backlog,
)
from shredline.loading import staging
from shredline.loading.bookkeeping import LoadMetadataStore
from shredline.loading.lenient import load_leniently
from shredline.loading.publishing import compact_history
from shredline.sinks import table as tables
from shredline.sinks.table import Table
from tests.building import ITEM, ResponsesBuilder, day, make_endpoint, items
from tests.comparing import assert_rows, collect_rows
from tests.odd_tables import RandomRunGenerator
from tests.sequential.loader import LandedTables, TargetTable
from tests.test_loading import INCREMENTAL_ENDPOINT, load_run, marks, published

pytestmark = pytest.mark.usefixtures("interpreted")


def make_records(name, *ids):
    return [{"id": key, "name": name} for key in ids]


def lose_power(*_, **__):
    raise OSError("power cut")


def test_late_arriving_run_is_applied_in_run_order(spark, warehouse):
    load_run(spark, warehouse, make_records("new", 1, 2), run=5)
    load_run(
        spark, warehouse, make_records("old", 1, 3) + make_records("new", 2), run=2
    )
    expected = [
        (1, "new", day(2), day(5)),
        (2, "new", day(2), None),
        (3, "old", day(2), None),
    ]
    assert_rows(published(warehouse, "name"), expected)


def test_late_page_and_retried_request_complete_runs_and_advance_watermarks(
    spark, warehouse
):
    responses = (
        ResponsesBuilder(INCREMENTAL_ENDPOINT)
        .add(items(*range(5)), 0)
        .add(items(5, 6), 5, run=2)
    )
    responses.add_text("busy", 0, source="b", status=503).add(
        items(20), 0, source="settled"
    )
    load_backlog(warehouse, responses.backlog(spark))
    report = load_backlog(
        warehouse,
        responses.add(items(5), 5).add(items(10), 0, source="b").backlog(spark),
    )
    run_log_df = report.runs.select(
        "source_name", "mark_before", "outcome", "mark_after"
    )
    assert_rows(
        run_log_df,
        [("a", None, "ok", "6"), ("a", "6", "ok", "7"), ("b", None, "ok", "1")],
    )
    assert_rows(
        published(warehouse),
        [*((key, day(1), None) for key in [*range(6), 10, 20]), (6, day(2), None)],
    )


def test_rollback_of_invalidated_run_restores_externally_written_rows(spark, warehouse):
    row_sql = "1L AS id, 'by hand' AS name, X'00' AS etl_row_hash, timestamp('2025-01-01 00:00:00Z') AS etl_created_at"
    warehouse.target(ITEM).overwrite(
        spark.sql(f"SELECT {row_sql}, timestamp(NULL) AS etl_updated_at")
    )
    responses = ResponsesBuilder(INCREMENTAL_ENDPOINT).add(items(1, 2), 0, run=3)
    load_backlog(warehouse, responses.backlog(spark))
    load_backlog(warehouse, responses.add_text("cut off", 0, run=3).backlog(spark))
    assert_rows(published(warehouse, "name"), [(1, "by hand", day(1), None)])
    assert_rows(marks(warehouse), [(None, None)])


def test_compacted_history_supports_late_runs_and_rollback(spark, warehouse):
    responses = (
        ResponsesBuilder(make_endpoint())
        .add(make_records("first try", 1, 2), run=3)
        .add(make_records("new", 1), run=5)
    )
    load_backlog(warehouse, responses.backlog(spark))
    load_backlog(
        warehouse, responses.add(make_records("second try", 1), run=3).backlog(spark)
    )
    compact_history(warehouse, ITEM)
    assert_rows(
        warehouse.history(ITEM).read().select("id", "name"),
        [(1, "second try"), (1, "new"), (2, None)],
    )

    load_backlog(
        warehouse,
        responses.add(make_records("old", 1, 2), run=2)
        .add_text("cut off", run=5)
        .backlog(spark),
    )
    assert_rows(
        published(warehouse, "name"),
        [(1, "second try", day(2), day(3)), (2, "old", day(2), None)],
    )


def test_purged_responses_do_not_trigger_reload(spark, warehouse):
    backlog = (
        ResponsesBuilder(INCREMENTAL_ENDPOINT)
        .add(items(*range(5)), 0)
        .add(items(5), 5)
        .backlog(spark)
    )
    load_backlog(warehouse, backlog)
    assert load_backlog(
        warehouse, replace(backlog, responses=backlog.responses.where("request = 5"))
    ).runs.isEmpty()


@pytest.mark.parametrize("incremental", [False, True])
def test_loading_random_batches_matches_single_load(
    spark, warehouse, tmp_path, incremental
):
    endpoint = make_endpoint(
        paging=OffsetPaging(3, 2), entrypoint="data", incremental=incremental
    )
    rng = random.Random(5)
    names = ["a", "b", "", None]
    generator = RandomRunGenerator(
        endpoint, lambda _: {"id": rng.randrange(150), "name": rng.choice(names)}, rng
    )
    generator.add_sources(12)
    indices = rng.sample(range(len(generator.rows)), len(generator.rows))
    for batch_indices in (indices[60:], indices[20:60], indices[:20]):
        load_backlog(
            warehouse,
            Backlog.landed_in(
                generator.land(spark, tmp_path, *batch_indices), endpoint
            ),
        )
        landed = LandedTables(str(tmp_path))
        expected = (
            landed.resumed_runs(endpoint, from_stored=False)
            if incremental
            else landed.runs(endpoint)
        )
        assert_rows(
            published(warehouse, "name"), TargetTable(ITEM).load(expected).tuples()
        )
        run_log_df = (
            warehouse.run_log(endpoint)
            .read()
            .select("source_name", "run_at", "outcome")
        )
        assert_rows(run_log_df, [(run.source, run.at, run.outcome) for run in expected])
        expected_retained_count = sum(
            len(run.rows["items"]) for run in expected if run.outcome == "grain"
        )
        assert warehouse.kept_stage(ITEM).read().count() == expected_retained_count


@pytest.mark.parametrize(
    "step",
    [
        (Load, "_keep_refused"),
        (LoadMetadataStore, "prepare_record"),
        (LoadMetadataStore, "record"),
    ],
    ids=str,
)
def test_rejected_run_is_retained_exactly_once_after_crash_and_retry(
    spark, warehouse, monkeypatch, step
):
    backlog = ResponsesBuilder(make_endpoint()).add(items(1, 2, 2)).backlog(spark)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(*step, lose_power)
        load_backlog(warehouse, backlog)
    load_backlog(warehouse, backlog)
    assert_rows(warehouse.kept_stage(ITEM).read().select("id"), zip([1, 2, 2]))


def test_load_recovers_from_crash_between_history_and_target_commits(
    spark, warehouse, monkeypatch
):
    responses = ResponsesBuilder(make_endpoint()).add(items(1, 2))
    original_commit = Table.commit

    def fail_on_target_commit(table, *args):
        (lose_power if table.path == warehouse.target(ITEM).path else original_commit)(
            table, *args
        )

    load_backlog(warehouse, responses.backlog(spark))
    backlog = responses.add(items(2, 3)).backlog(spark)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "commit", fail_on_target_commit)
        load_backlog(warehouse, backlog)
    load_backlog(warehouse, backlog)
    assert_rows(published(warehouse), [(2, day(1), None), (3, day(1), None)])


def test_repeated_lenient_load_quarantines_once(spark, warehouse):
    for _ in range(2):
        load_leniently(
            warehouse,
            ResponsesBuilder(make_endpoint()).add(items(1, "x")).backlog(spark),
        )
    assert (
        warehouse.quarantine("items").read().count(),
        published(warehouse).count(),
    ) == (1, 1)


def test_updating_adjacent_keys_rewrites_few_files(
    spark, warehouse, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"})
    monkeypatch.setattr(tables, "_SMALL_FILE_BYTES", 1000)
    load_run(spark, warehouse, items(*range(8000)), run=1)
    files_before = warehouse.target(ITEM).current().files.keys()
    load_run(spark, warehouse, make_records("changed", *range(4500, 4550)), run=2)
    assert (
        len(files_before) == 8
        and len(files_before - warehouse.target(ITEM).current().files.keys()) <= 2
    )
    assert_rows(
        published(warehouse, "name").selectExpr(
            "count(*)", "count_if(name = 'changed')"
        ),
        [(8000, 50)],
    )


def test_restaging_is_limited_to_sources_with_rejected_runs_and_two_passes(
    spark, warehouse, monkeypatch
):
    model = replace(ITEM, audit="SELECT every(name != 'bad') AS good FROM {table}")
    responses = ResponsesBuilder(replace(INCREMENTAL_ENDPOINT, models=[model]))
    staged_sources = []
    original_stage = staging.stage_delivery
    for run in range(1, 8):
        responses.add(make_records("good" if run == 6 else "bad", 1), 0, run=run).add(
            make_records("good", 2), 0, run=run, source="b"
        )

    def stage_and_record_sources(delivery, scratch):
        staged_sources.append(
            {source for (source,) in collect_rows(delivery.runs.select("source_name"))}
        )
        return original_stage(delivery, scratch)

    monkeypatch.setattr(staging, "stage_delivery", stage_and_record_sources)
    assert load_backlog(warehouse, responses.backlog(spark)).refused == 5
    assert staged_sources == [{"a", "b"}, {"a"}, {"a"}]
    assert_rows(published(warehouse), [(1, day(6), None), (2, day(1), None)])


def test_views_return_current_rows_after_each_load(spark, warehouse):
    warehouse.create_views(prefix="shop_")
    for run, name in enumerate(["first", "second"], 1):
        load_run(spark, warehouse, make_records(name, 1), run)
        assert_rows(
            spark.sql("SELECT name, length(etl_row_hash) FROM shop_items"), [(name, 16)]
        )
    assert_rows(warehouse.sql("SELECT '{' || name FROM Items;"), [("{second",)])


def test_lookup_picks_up_new_rows_from_published_input_table(
    spark, warehouse, tmp_path
):
    details_model = Model("details", ITEM.fields)
    lookup = make_endpoint(
        details_model,
        paging=LookupPaging("SELECT 'a' AS source_name, id FROM items", "/items/{id}"),
    )
    lookup = replace(lookup, name="lookup", landing=Landing("lookups", "asked_for"))
    landing_zone = (
        ResponsesBuilder(lookup)
        .add({"id": 1}, "/items/1")
        .add({"id": 2}, "/items/2")
        .land(spark, tmp_path)
    )
    for run in (1, 2):
        load_run(spark, warehouse, items(run), run)
        load_backlog(warehouse, Backlog.landed_in(landing_zone, lookup, warehouse))
        assert_rows(
            warehouse.target(details_model).read().select("id"), zip(range(1, run + 1))
        )
