"""Tests for streaming from landing files: late and duplicate responses, restarts and crash recovery."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shredline import CursorPaging, LookupPaging, OffsetPaging
from shredline.sinks.table import Table
from shredline.streaming import (
    AppendingLoads,
    RunProgress,
    UpsertingLoads,
    append_until_caught_up,
    match_lookups,
    run_until_caught_up,
)
from tests.building import ITEM, ResponsesBuilder, day, make_endpoint, items
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("interpreted")


def catch_up(landing_zone, handler):
    run_until_caught_up(
        landing_zone.response_stream(handler.endpoint, 1), handler, handler.checkpoint
    )


def test_late_and_duplicate_responses_do_not_overwrite_newer_rows(
    spark, warehouse, tmp_path
):
    responses = (
        ResponsesBuilder(make_endpoint())
        .add(items(1, 2), run=1)
        .add([{"id": 1}], run=2)
        .add(items(1, 1), run=3)
    )
    loader = UpsertingLoads(warehouse, responses.endpoint)
    catch_up(responses.land(spark, tmp_path, 1, 1, 2), loader)
    catch_up(responses.land(spark, tmp_path, 0, 1, 2), loader)
    assert_rows(
        loader.table(ITEM)
        .read()
        .select("id", "name", "etl_first_run_at", "run_at", "etl_loads"),
        [(1, None, day(1), day(2), 2), (2, "item 2", day(1), day(1), 1)],
    )
    assert_rows(
        loader.log().read().select("response_id", "outcome"),
        [(1, "ok"), (2, "ok"), (3, "grain")],
    )
    assert_rows(
        loader.refused().read().select("outcome", "body"),
        [("grain", responses.rows[2]["body"])],
    )


@pytest.mark.parametrize(
    ("handler", "loaded"),
    [(UpsertingLoads, "sum(etl_loads)"), (AppendingLoads, "count(*)")],
)
def test_batch_replay_is_idempotent_after_crash_before_log_commit(
    spark, warehouse, tmp_path, monkeypatch, handler, loaded
):
    landing_zone = (
        ResponsesBuilder(make_endpoint())
        .add(items(1, 2))
        .add(items(1), run=2)
        .land(spark, tmp_path)
    )
    loader = handler(warehouse, make_endpoint())
    original_commit = Table.commit

    def fail_on_log_commit(table, *args):
        if table.path == loader.log().path:
            raise OSError("power cut")
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "commit", fail_on_log_commit)
        catch_up(landing_zone, loader)
    assert loader.table(ITEM).exists() and not loader.log().exists()
    catch_up(landing_zone, loader)
    assert_rows(loader.table(ITEM).read().selectExpr(loaded), [(3,)])
    assert loader.log().read().count() == 2


def test_cursor_run_transitions_from_waiting_to_complete_to_failed(
    spark, warehouse, tmp_path
):
    responses = ResponsesBuilder(
        make_endpoint(paging=CursorPaging("data[-1].id"), entrypoint="data")
    )
    responses.add({"data": items(1, 2)}).add({"data": items(3)}, "2").add(
        {"data": []}, "3"
    )
    responses.add(None, "2", status=500)
    progress = RunProgress(warehouse, responses.endpoint)
    for batch_indices, expected in [
        ((2, 0), ("waiting", 1, 2, "2")),
        ((1,), ("complete", 2, 3, None)),
        ((3, 1), ("failed", 1, 2, None)),
    ]:
        catch_up(responses.land(spark, tmp_path, *batch_indices), progress)
        assert_rows(
            progress.runs()
            .read()
            .select("state", "pages", "records", "awaited_request"),
            [expected],
        )


def test_safe_offset_stops_at_first_gap(spark, warehouse, tmp_path):
    responses = ResponsesBuilder(make_endpoint(paging=OffsetPaging(page_size=2)))
    responses.add(items(1, 2), 0).add(items(3, 4), 2).add(items(5), 4).add(items(9), 1)
    progress = RunProgress(warehouse, responses.endpoint)
    for batch_indices, expected in [((0, 2, 3), (3, 5, 2)), ((1,), (4, 5, 5))]:
        catch_up(responses.land(spark, tmp_path, *batch_indices), progress)
        assert_rows(
            progress.runs().read().select("filled_pages", "high_water", "safe_offset"),
            [expected],
        )


@pytest.mark.parametrize("retention", [None, "30 days"])
def test_inputs_and_responses_join_regardless_of_arrival_order(
    spark, warehouse, tmp_path, retention
):
    endpoint = make_endpoint(paging=LookupPaging("SELECT * FROM {inputs}", "/geo/{ip}"))
    responses = (
        ResponsesBuilder(endpoint)
        .add({"id": 1}, "/geo/early")
        .add({"id": 2}, "/geo/late")
        .add({}, "/geo/bad")
    )
    (tmp_path / "inputs.parquet").mkdir()
    for batch_id, (ips, batch_indices) in enumerate(
        [(["late", "bad"], (0, 2)), (["early"] * 3 + [None], (0, 1))]
    ):
        rows = [{"source_name": "a", "run_at": day(1), "ip": ip} for ip in ips]
        pq.write_table(
            pa.Table.from_pylist(rows),
            tmp_path / "inputs.parquet" / f"{batch_id}.parquet",
        )
        landing_zone = responses.land(spark, tmp_path, *batch_indices)
        inputs_df = landing_zone.table_stream(
            "inputs", "source_name string, run_at timestamp, ip string"
        )
        matches_df = match_lookups(
            inputs_df,
            landing_zone.response_stream(endpoint),
            endpoint,
            ITEM,
            ["ip"],
            retention=retention,
        )
        stored_df = append_until_caught_up(matches_df, warehouse, "matches")
    assert_rows(stored_df.select("ip", "found.id"), [("late", 2), *[("early", 1)] * 3])
