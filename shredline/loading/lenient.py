"""Lenient loading: quarantine bad rows instead of rejecting the runs that contain them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from shredline.functions.sql_text import literal
from shredline.loading.publishing import (
    RUN_SPAN_AGGREGATES,
    Publication,
    classify_against_version,
    ensure_target_schema,
)
from shredline.loading.reading import Backlog, ScanOutput, BacklogReader
from shredline.operators.frames import RUN_KEYS, aggregate, select, union_all
from shredline.operators.merge import ACTIONS
from shredline.operators.shred import IS_VALID, prepare_for_stage, with_raw_json
from shredline.plans import Model
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir
from shredline.sinks.warehouse import Warehouse

_ROW_STATUSES = ("invalid", "repeated", *ACTIONS)


def load_leniently(warehouse: Warehouse, backlog: Backlog) -> DataFrame:
    """For each model, publish the valid, non-duplicate rows of every successfully scanned run.

    Invalid rows go to the model's quarantine table with their run, ``etl_reason``, errors and
    raw JSON. Valid rows that share a key within a run are all quarantined too, since there is no
    way to tell which is correct. Runs are scanned from the beginning and are not logged. Reloading
    a run replaces the rows it previously published and quarantined.

    Returns:
        One row per successfully scanned run and ``model``, with ``rows_read`` and the counts of
        invalid, repeated (duplicate key), inserted, updated and unchanged rows.
    """
    spark = warehouse.spark
    with ScratchDir(spark) as scratch, BacklogReader(backlog, scratch) as reader:
        scan_output = reader.deliver()
        runs_df, span = scratch.save_measured(
            scan_output.complete_runs, **RUN_SPAN_AGGREGATES
        )
        load_model = partial(
            _load_model, warehouse, scan_output, runs_df, span, scratch
        )
        count_dfs = run_concurrently(
            spark, [partial(load_model, model) for model in backlog.endpoint.models]
        )
        warehouse.refresh_views()
        return ScratchDir.until_exit(spark).save(union_all(count_dfs))


def _load_model(
    warehouse: Warehouse,
    delivery: ScanOutput,
    runs: DataFrame,
    span: Mapping[str, int],
    scratch: ScratchDir,
    model: Model,
) -> DataFrame:
    staged_df = scratch.save(
        prepare_for_stage(delivery.rows(model), model), model.stage_name
    )
    valid_df = staged_df.where(IS_VALID)
    key_columns = [*RUN_KEYS, *model.keys]
    duplicate_keys_df = scratch.save(
        aggregate(valid_df, key_columns, _rows="count(*)").where("_rows > 1")
    )
    rejected_df = union_all(
        [
            select(staged_df.where(f"NOT {IS_VALID}"), "*", etl_reason="'invalid'"),
            select(
                valid_df.join(duplicate_keys_df, key_columns, "semi"),
                "*",
                etl_reason="'repeated'",
            ),
        ]
    )
    quarantine_df = with_raw_json(rejected_df, delivery.pages, delivery.endpoint, model)
    accepted_df = valid_df.join(duplicate_keys_df, key_columns, "anti")
    table = warehouse.target(model)
    ensure_target_schema(table, model)
    _, version, classified_df = run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.quarantine(model.name).replace,
                quarantine_df,
                RUN_KEYS,
                replaced=runs,
            ),
            partial(
                Publication(
                    warehouse, delivery.endpoint, model, runs, span, scratch
                ).prepare,
                accepted_df,
            ),
            lambda: scratch.save(
                classify_against_version(
                    table, table.current(), accepted_df, model, scratch, span["count"]
                )
            ),
        ],
    )
    table.commit(version)
    statuses_df = union_all(
        [
            runs,
            select(rejected_df, *RUN_KEYS, fate="etl_reason"),
            select(classified_df, *RUN_KEYS, fate="etl_action"),
        ]
    )
    return aggregate(
        statuses_df,
        RUN_KEYS,
        model=literal(model.name),
        rows_read="count(fate)",
        **{
            f"rows_{status}": f"count_if(fate = '{status}')" for status in _ROW_STATUSES
        },
    )
