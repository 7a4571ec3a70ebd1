"""End-to-end load tests against a persistent warehouse: merges, schema evolution, watermarks and restarts."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from shredline import (
    CursorPaging,
    Field,
    Landing,
    Load,
    Model,
    NextUrlPaging,
    OffsetPaging,
    Registry,
    Service,
    load_all,
    load_backlog,
    load_source,
)
from shredline.errors import SchemaEvolutionError, SettingError
from shredline.loading.alerts import alert_on_failure
from shredline.loading.lenient import load_leniently
from shredline.operators import watermarks
from shredline.sources.http import HttpConfig, Response
from tests.building import ITEM, ResponsesBuilder, day, make_endpoint, items
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")

INCREMENTAL_ENDPOINT = make_endpoint(
    paging=OffsetPaging(page_size=5, block_pages=2), incremental=True
)


def published(warehouse, *columns):
    return (
        warehouse.target(ITEM)
        .read()
        .select("id", *columns, "etl_created_at", "etl_updated_at")
    )


def marks(warehouse):
    return (
        warehouse.watermarks().read().select("watermark_committed", "watermark_staged")
    )


def load_run(spark, warehouse, body, run, model=ITEM, **options):
    return load_backlog(
        warehouse,
        ResponsesBuilder(make_endpoint(model)).add(body, run=run).backlog(spark),
        **options
    )


def history():
    """Build five runs: key 1 is unchanged, 2 changes and reverts, 3 toggles null/empty, 4 is nulled, 5 is sent once."""
    names_by_key = {
        1: "aaaaa",
        2: "abbaa",
        3: [None, "", None, "", ""],
        4: ["a", "a", None, None, ""],
        5: "a",
    }
    responses = ResponsesBuilder(make_endpoint())
    for run in (3, 1, 5, 2, 4):
        records = [
            {"id": key, "name": names[run - 1]}
            for key, names in names_by_key.items()
            if run <= len(names)
        ]
        responses.add(records, run=run)
    return responses


EXPECTED_ROWS_AFTER_HISTORY = [
    (1, "a", day(1), None),
    (2, "a", day(1), day(4)),
    (3, None, day(1), None),
    (4, None, day(1), day(3)),
    (5, "a", day(1), None),
]


def test_row_is_updated_only_when_hash_changes(spark, warehouse, any_group_size):
    load_backlog(warehouse, history().backlog(spark))
    assert_rows(published(warehouse, "name"), EXPECTED_ROWS_AFTER_HISTORY)


def test_batched_loads_match_single_load_and_process_each_run_once(spark, warehouse):
    backlog = history().backlog(spark)
    batches = [backlog.where("run_at < '2025-01-03T00:00:00Z'"), backlog, backlog]
    assert [load_backlog(warehouse, batch).accepted for batch in batches] == [2, 3, 0]
    assert_rows(published(warehouse, "name"), EXPECTED_ROWS_AFTER_HISTORY)
    assert warehouse.run_log(backlog.endpoint).read().count() == 5


def test_unchanged_rows_do_not_rewrite_data_files(spark, warehouse):
    load_run(spark, warehouse, items(1, 2), run=1)
    files_before = warehouse.target(ITEM).current().files
    load_run(spark, warehouse, items(2, 1), run=2)
    assert warehouse.target(ITEM).current().files == files_before


def test_rejected_run_retains_staged_rows_without_blocking_other_runs(spark, warehouse):
    responses = (
        ResponsesBuilder(make_endpoint())
        .add(items(1, 2, 2), source="bad")
        .add(items(3), source="good")
    )
    load = Load.begin(warehouse, responses.backlog(spark))
    assert warehouse.target(ITEM).read().isEmpty()
    load.publish()
    assert list(Path(load.scratch.path).glob("stage_items*"))
    report = load.finish()
    assert not Path(load.scratch.path).exists()
    assert_rows(
        report.runs.select("source_name", "outcome"), [("bad", "grain"), ("good", "ok")]
    )
    assert_rows(published(warehouse), [(3, day(1), None)])
    assert_rows(
        warehouse.kept_stage(ITEM).read().select("source_name", "id"),
        zip(["bad"] * 3, [1, 2, 2]),
    )


def test_column_names_can_match_sql_keywords_and_internal_columns(spark, warehouse):
    column_names = "order request position outcome message fault raw item body document state mark step".split()
    model = Model(
        "items",
        [Field(name, "int", "root.id", key=name != "body") for name in column_names],
    )
    responses = ResponsesBuilder(replace(INCREMENTAL_ENDPOINT, models=[model]))
    load_backlog(
        warehouse, responses.add(items(1), 0).add(items(1, 2), 0, run=2).backlog(spark)
    )
    load_backlog(warehouse, responses.add(items(1, 2, 1), 0, run=3).backlog(spark))
    assert_rows(
        warehouse.target(model).read().select(*column_names),
        [[key] * len(column_names) for key in (1, 2)],
    )


def test_schema_evolution_adds_new_columns_and_retains_removed_ones(spark, warehouse):
    load_run(spark, warehouse, items(1, 2), run=1)
    evolved_model = Model(
        "items", [ITEM.fields[0], Field("size", "int", "root.size", optional=True)]
    )
    load_run(
        spark, warehouse, [{"id": 2, "size": 9}, {"id": 3}], run=2, model=evolved_model
    )
    assert_rows(
        published(warehouse, "name", "size"),
        [
            (1, "item 1", None, day(1), None),
            (2, "item 2", 9, day(1), day(2)),
            (3, None, None, day(2), None),
        ],
    )


def test_breaking_schema_changes_require_empty_table_or_reset(spark, warehouse):
    stricter_model = Model("items", [*ITEM.fields, Field("size", "int", "root.id")])
    retyped_model = Model("items", [ITEM.fields[0], Field("name", "int", "root.id")])
    load_run(spark, warehouse, items(1), run=1)
    for model, expected_error in [
        (stricter_model, "must be optional: size"),
        (retyped_model, "cannot become bigint"),
    ]:
        with pytest.raises(SchemaEvolutionError, match=expected_error):
            load_run(spark, warehouse, items(2), run=2, model=model)
    load_run(spark, warehouse, [], run=1, reset=True)
    load_run(spark, warehouse, items(2), run=2, model=stricter_model)
    assert_rows(published(warehouse, "size"), [(2, 2, day(2), None)])


def test_watermark_is_staged_on_scan_and_committed_only_after_publish(spark, warehouse):
    responses = ResponsesBuilder(INCREMENTAL_ENDPOINT).add(items(1, 2, 3), 0)
    Load.begin(warehouse, responses.backlog(spark)).publish()
    assert_rows(marks(warehouse), [(None, "3")])

    load_backlog(warehouse, responses.backlog(spark))
    assert_rows(marks(warehouse), [("3", "3")])

    load_backlog(
        warehouse, responses.add(items(1, 2, 3, "bad"), 0, run=2).backlog(spark)
    )
    assert_rows(marks(warehouse), [("3", "4")])

    load_backlog(
        warehouse, responses.add(items("bad", 2, 3, 4), 0, run=3).backlog(spark)
    )
    assert_rows(marks(warehouse), [("4", "4")])
    assert_rows(
        published(warehouse),
        [*((key, day(1), None) for key in (1, 2, 3)), (4, day(3), None)],
    )


def test_next_load_commits_watermarks_of_load_that_crashed_after_logging(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    responses = ResponsesBuilder(INCREMENTAL_ENDPOINT).add(items(1, 2), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(watermarks, "commit_positions", simulate_crash)
        load_backlog(warehouse, responses.backlog(spark))
    report = load_backlog(
        warehouse, responses.add(items(1, 2, 3), 0, run=2).backlog(spark)
    )
    assert_rows(
        report.runs.select("mark_before", "rows_published", "mark_after"),
        [("2", 1, "3")],
    )


def test_reset_replays_incremental_runs_and_clears_state_of_excluded_runs(
    spark, warehouse
):
    responses = (
        ResponsesBuilder(INCREMENTAL_ENDPOINT)
        .add(items(*range(5)), 0)
        .add(items(*range(5, 10)), 5)
    )
    backlog = (
        responses.add(items(10), 10, run=2).add(items(10, 11), 10, run=3).backlog(spark)
    )
    load_backlog(warehouse, backlog)
    load_backlog(
        warehouse, backlog.where("run_at < '2025-01-03T00:00:00Z'"), reset=True
    )
    assert_rows(published(warehouse).select("id"), zip(range(11)))
    assert_rows(
        load_backlog(warehouse, backlog).runs.select("mark_before", "rows_published"),
        [("11", 1)],
    )


@pytest.mark.parametrize(
    "paging", [OffsetPaging(5), CursorPaging(), NextUrlPaging("/1", resume="skip")]
)
def test_empty_backlog_creates_empty_tables(spark, warehouse, paging):
    report = load_backlog(
        warehouse,
        ResponsesBuilder(make_endpoint(paging=paging, incremental=True)).backlog(spark),
    )
    assert (report.accepted, report.refused) == (0, 0)
    assert published(warehouse).isEmpty() and marks(warehouse).isEmpty()


def test_lenient_load_quarantines_bad_rows_with_raw_json(spark, warehouse):
    body = [{"id": 1}, {"id": "x"}, {"id": 2}, {"id": "2"}]
    counts_df = load_leniently(
        warehouse, ResponsesBuilder(make_endpoint()).add(body).backlog(spark)
    )
    assert_rows(counts_df.drop("run_at", "source_name"), [("items", 4, 1, 2, 1, 0, 0)])
    assert_rows(published(warehouse), [(1, day(1), None)])
    assert_rows(
        warehouse.quarantine("items").read().select("etl_reason", "etl_raw_json"),
        [
            ("invalid", '{"id":"x"}'),
            ("repeated", '{"id":2}'),
            ("repeated", '{"id":"2"}'),
        ],
    )


def test_load_source_filters_by_source_and_cutoff_time(spark, warehouse, tmp_path):
    responses = (
        ResponsesBuilder(make_endpoint())
        .add(items(1))
        .add(items(2), run=2)
        .add(items(3), source="b")
    )
    zone = responses.land(spark, tmp_path)
    registry = Registry([Service("shop", [make_endpoint()], sources=["a"])])
    assert (
        str(load_source(registry, zone, warehouse, "a", until=day(2)))
        == "1 runs succeeded, 0 failed"
    )
    assert_rows(published(warehouse), [(1, day(1), None)])
    with pytest.raises(SettingError, match="reset shop instead"):
        load_source(registry, zone, warehouse, "a", reset=True)


def test_reset_preserves_rows_from_all_endpoints_sharing_a_table(
    spark, warehouse, tmp_path
):
    second_endpoint = replace(
        make_endpoint(), name="second", landing=Landing("more_responses")
    )
    ResponsesBuilder(second_endpoint).add(items(2)).land(spark, tmp_path)
    zone = ResponsesBuilder(make_endpoint()).add(items(1)).land(spark, tmp_path)
    load_run(spark, warehouse, items(9), run=1)
    registry = Registry([Service("shop", [make_endpoint(), second_endpoint])])
    with pytest.raises(SettingError, match="reset shop instead"):
        load_source(registry, zone, warehouse, "shop", "second", reset=True)
    load_all(registry, zone, warehouse, reset=True).raise_errors()
    assert_rows(published(warehouse), [(1, day(1), None), (2, day(1), None)])


def test_failed_endpoint_is_reported_without_blocking_other_endpoints(
    spark, warehouse, tmp_path
):
    zone = (
        ResponsesBuilder(make_endpoint())
        .add(items(1))
        .add(None, run=2, status=503)
        .land(spark, tmp_path)
    )
    failing_endpoint = replace(
        make_endpoint(), name="missing", landing=Landing("nowhere")
    )
    summary = load_all(
        Registry([Service("shop", [failing_endpoint, make_endpoint()])]),
        zone,
        warehouse,
    )
    assert_rows(published(warehouse), [(1, day(1), None)])
    with pytest.raises(ExceptionGroup, match="not loaded: missing"):
        summary.raise_errors()

    payloads = []
    webhook = HttpConfig(
        lambda request: payloads.append(json.loads(request.body)) or Response(200)
    )
    assert alert_on_failure(summary, "https://alerts.example", webhook)
    assert payloads[0]["text"].splitlines() == [
        "1 runs succeeded, 1 failed; not loaded: missing",
        "- missing stopped: AnalysisException",
        "- listing of a: the response is unreadable: status",
    ]
    assert not alert_on_failure(
        summary, "https://alerts.example", HttpConfig(lambda request: Response(404))
    )
