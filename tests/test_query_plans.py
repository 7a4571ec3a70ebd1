"""Tests for physical plan properties that determine performance at scale."""

from dataclasses import replace
from functools import partial

import pytest

from shredline import OffsetPaging, catalog
from shredline.catalog import billing, payments, shop, weather
from shredline.jobs import (
    discovery,
    incremental,
    lookups,
    merges,
    paging,
    profiles,
    shredding,
    validation,
)
from shredline.jobs.common import read_backlog
from shredline.loading.reading import BacklogReader
from shredline.loading.staging import stage_backlog
from shredline.operators.audit_queries import AuditQuery
from shredline.operators.audits import assess_runs
from shredline.operators.chains import follow_links
from shredline.operators.frames import RUN_KEYS, aggregate, attach
from shredline.operators.merge import classify_changes, net_changes
from shredline.session import run_concurrently
from shredline.streaming import RunProgress, UpsertingLoads
from tests.building import ITEM, ResponsesBuilder, make_endpoint, items
from tests.comparing import assert_rows
from tests.plans import plan_of, shuffled_columns


@pytest.fixture
def written_frames(spark, monkeypatch):
    """Capture every DataFrame written after this fixture is set up."""
    dfs, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or original_write(df))
    )
    return dfs


@pytest.fixture(autouse=True)
def as_if_nothing_were_small(configure):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    configure(settings)


@pytest.mark.parametrize(
    "job",
    [
        shredding.row_hashes,
        shredding.shred_scalar_lists,
        shredding.shred_event_props,
        validation.validate_custom_rules,
        profiles.approx_column_profile,
        lookups.lookup_enrich_inputs,
    ],
)
def test_bodies_are_parsed_once_without_python_udfs(spark, sample_dir, job):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_unused_body_column_is_pruned(spark, sample_dir):
    for job in (incremental.resume_points, lookups.lookup_unmatched_requests):
        assert "body" not in plan_of(job(spark, sample_dir))


@pytest.mark.parametrize("job", [discovery.json_path_map, discovery.unmapped_paths])
def test_path_discovery_parses_once_per_endpoint_without_python_udfs(
    spark, sample_dir, job
):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("parseJson") == 3 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "job",
    [
        paging.page_answers,
        paging.scan_offset_pages,
        shredding.shred_object_anchor,
        shredding.shred_scalar_lists,
        validation.validation_errors,
        validation.validate_max_length,
        validation.validate_custom_rules,
        profiles.approx_key_counts,
        profiles.approx_amount_quantiles,
        merges.stale_target_rows,
    ],
)
def test_jobs_with_narrow_results_do_not_shuffle_bodies(
    spark, sample_dir, written_frames, job
):
    dfs = [job(spark, sample_dir), *written_frames]
    shuffled = {name for df in dfs for name in shuffled_columns(df)}
    assert shuffled and not shuffled & {"body", "document"}
    assert not any(
        "max_by" in line and "body" in line
        for df in dfs
        for line in plan_of(df).splitlines()
    )


def test_page_delivery_does_not_shuffle_cached_documents(spark, sample_dir, scratch):
    with BacklogReader(
        read_backlog(spark, sample_dir, catalog.CHARGES), scratch
    ) as reader:
        plan = plan_of(reader.deliver().rows(payments.CHARGE))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


@pytest.mark.parametrize(
    ("endpoint", "model"),
    [(catalog.PRODUCTS, shop.REVIEW), (catalog.WEATHER, weather.HOURLY)],
)
def test_backlog_merge_uses_one_shuffle(spark, sample_dir, scratch, endpoint, model):
    stage = stage_backlog(read_backlog(spark, sample_dir, endpoint), scratch)
    classified_df = classify_changes(
        stage.tables[model.name], model, scratch, stage.run_count
    )
    assert plan_of(net_changes(classified_df, model)).count("Exchange") == 1


@pytest.fixture
def item_stage(spark, scratch):
    """Stage three runs: one valid, one with a duplicate key, and one with invalid rows and a duplicate key."""
    responses = (
        ResponsesBuilder(make_endpoint()).add(items(1, 2)).add(items(3, 3), run=2)
    )
    responses.add([*items(4), {"id": 4, "name": 4}, {}], run=3)
    return stage_backlog(responses.backlog(spark), scratch)


def test_filtering_few_rejected_runs_does_not_shuffle_staged_rows(item_stage):
    accepted_df = item_stage.accepted(ITEM)
    retained_df = item_stage.kept(ITEM)
    assert not shuffled_columns(accepted_df) and not shuffled_columns(retained_df)
    assert_rows(accepted_df.select("id"), [(1,), (2,)])
    assert_rows(retained_df.select("id"), [(3,), (3,)])


def test_large_set_of_rejected_runs_is_not_broadcast(item_stage):
    stage = replace(item_stage, outcomes={**item_stage.outcomes, "grain": 10**6})
    assert "Broadcast" not in plan_of(stage.accepted(ITEM)) + plan_of(stage.kept(ITEM))


def test_merge_shuffles_row_values_as_one_column(item_stage, scratch):
    changes_df = net_changes(
        classify_changes(
            item_stage.accepted(ITEM), ITEM, scratch, item_stage.run_count
        ),
        ITEM,
    )
    assert shuffled_columns(changes_df) & set(ITEM.columns) == {"id"}
    assert_rows(changes_df.select(*ITEM.columns), [(1, "item 1"), (2, "item 2")])


def test_runs_are_assessed_without_sorting_rows(item_stage):
    assessed_df = assess_runs(
        item_stage.runs.selectExpr(*RUN_KEYS, "string(NULL) AS fault"),
        item_stage.tables,
        make_endpoint(),
    )
    assert not any(
        "Sort" in line and " id#" in line for line in plan_of(assessed_df).splitlines()
    )
    expected = [
        ("ok", None),
        ("grain", "repeated keys: 1, such as in items"),
        ("invalid", "invalid rows: 2, such as items.id: missing"),
    ]
    assert_rows(assessed_df.select("outcome", "message"), expected)


@pytest.mark.parametrize("own_limit", [None, "20000"])
def test_table_writes_default_to_jit_method_size_limit(
    spark, warehouse, monkeypatch, configure, own_limit
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    df_class = type(spark.range(0))
    limits = []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(
            lambda df: limits.append(spark.conf.get(conf_key)) or original_write(df)
        ),
    )
    configure({conf_key: own_limit} if own_limit else {})
    run_concurrently(
        spark,
        [
            partial(warehouse.target(model).overwrite, spark.range(3))
            for model in (ITEM, shop.REVIEW)
        ],
    )
    assert limits == [own_limit or "8000"] * 2
    assert spark.conf.get(conf_key, None) == own_limit


def test_audit_query_joins_staged_tables_by_run(spark, sample_dir, scratch):
    stage = stage_backlog(
        read_backlog(spark, sample_dir, catalog.TRANSACTIONS), scratch
    )
    plan = plan_of(
        AuditQuery(
            stage.runs, stage.tables, catalog.TRANSACTIONS, billing.TRANSACTION
        ).for_all()
    )
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 100 = 0, id, 0) AS key", "id"
    )
    with_totals_df = attach(df, aggregate(df, ["key"], total="sum(id)"), ["key"])
    max_share_df = aggregate(with_totals_df, ["key"], share="max(id / total)")
    assert len(max_share_df.collect()) == 500
    assert "skew=true" in plan_of(max_share_df)


@pytest.mark.parametrize(
    ("handler", "paging", "columns"),
    [
        (UpsertingLoads, None, ["id", "response_id"]),
        (RunProgress, OffsetPaging(5), ["run_at"]),
    ],
)
def test_micro_batch_pushes_down_range_filters(
    spark, warehouse, written_frames, handler, paging, columns
):
    endpoint = make_endpoint(paging=paging)
    for batch_id in (1, 2):
        responses = ResponsesBuilder(endpoint, first_id=batch_id).add(
            items(batch_id), 0, run=batch_id
        )
        handler(warehouse, endpoint)(responses.frame(spark), batch_id)
    plans = "".join(map(plan_of, written_frames))
    assert all(f"GreaterThanOrEqual({column}," in plans for column in columns)


def test_lookup_enrichment_uses_skew_join_for_hot_ip(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    inputs_df = spark.read.parquet(f"{sample_dir}/lookup_inputs.parquet")
    single_input_df = inputs_df.where("ip IS NOT NULL").limit(1)
    skewed_df = single_input_df.selectExpr(
        "explode(sequence(1L, 50000)) AS input_id", "* EXCEPT (input_id)"
    )
    inputs_df.union(skewed_df).repartition(8).write.parquet(
        f"{tmp_path}/lookup_inputs.parquet"
    )
    spark.read.parquet(f"{sample_dir}/lookup_responses.parquet").write.parquet(
        f"{tmp_path}/lookup_responses.parquet"
    )
    enriched_df = lookups.lookup_enrich_inputs(spark, str(tmp_path))
    assert len(enriched_df.collect()) == inputs_df.count() + 50_000
    assert "skew=true" in plan_of(enriched_df)


def test_follow_links_uses_skew_join_when_many_pages_link_to_one(
    spark, scratch, written_frames, tiny_group_limits
):
    nodes_df = spark.range(20_000, numPartitions=8).selectExpr(
        "0 AS graph", "id AS node", "IF(id = 1, -1, 1) AS link", "id = 0 AS is_start"
    )
    path_df = follow_links(nodes_df, ["graph"], scratch, at_most=20_000)
    assert_rows(path_df.select("node", "step"), [(0, 0), (1, 1)])
    pointer_jumps_df = next(df for df in written_frames if "_to" in df.columns)
    assert len(pointer_jumps_df.collect()) == 19_999
    assert "skew=true" in plan_of(pointer_jumps_df)
