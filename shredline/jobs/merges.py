"""Jobs that merge into target tables and report on changes, stale rows and schema evolution."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import PRODUCTS, TICKERS, WEATHER
from shredline.catalog.payments import CHARGE
from shredline.catalog.quotes import TICKER
from shredline.catalog.shop import PRODUCT, REVIEW
from shredline.functions.hashing import row_hash
from shredline.functions.sql_text import timestamp_literal, literal, quoted
from shredline.jobs.common import (
    read_parsed_responses,
    read_initial_target,
    read_target,
    read_model_rows,
    stage_endpoint,
    create_seeded_warehouse,
    with_model_name,
)
from shredline.loading.publishing import ensure_target_schema, merge_with_actions
from shredline.operators import drift
from shredline.operators.evolution import ETL_COLUMNS
from shredline.operators.frames import (
    RUN_KEYS,
    aggregate,
    get_latest_records,
    select,
    union_all,
)
from shredline.operators.merge import (
    ACTIONS,
    change_history,
    classify_changes,
    count_actions,
)
from shredline.operators.shred import valid_rows
from shredline.plans import Model
from shredline.sinks.folders import ScratchDir


def merge_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    merged_at: datetime = datetime(2025, 3, 15, tzinfo=UTC),
) -> DataFrame:
    """Upsert the latest valid record for each key into the tickers table in a single merge.

    Returns the merged table with each row's ``action``: inserted, updated, unchanged, or
    untouched if no response contains its key.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, TICKER)
    source_rows = valid_rows(
        read_parsed_responses(spark, data_dir, TICKERS), TICKERS, TICKER
    )
    order_columns = [*RUN_KEYS, "response_id", "etl_position"]
    snapshot = select(
        get_latest_records(
            source_rows.select(*TICKER.columns, *order_columns),
            TICKER.keys,
            order_columns,
        ),
        *TICKER.columns,
        etl_row_hash=row_hash(TICKER),
        run_at=timestamp_literal(merged_at),
        source_name="'snapshot'",
    )
    merged = merge_with_actions(
        warehouse.target(TICKER),
        snapshot,
        TICKER,
        ScratchDir.until_exit(spark),
        run_count=1,
    )
    actions = select(merged, *TICKER.keys, action="etl_action")
    table = read_target(warehouse, TICKER).join(actions, TICKER.keys, "left")
    return table.fillna("untouched", ["action"])


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated and unchanged rows per table for each accepted weather run."""
    stage = stage_endpoint(spark, data_dir, WEATHER)
    scratch = ScratchDir.until_exit(spark)

    def get_merge_actions(model: Model) -> DataFrame:
        classified = classify_changes(
            stage.accepted(model), model, scratch, stage.run_count
        )
        rows = union_all(
            [classified.select(*RUN_KEYS, "etl_action"), stage.accepted_runs]
        )
        return with_model_name(rows, model)

    counts = count_actions(
        union_all(map(get_merge_actions, WEATHER.models)), [*RUN_KEYS, "model"]
    )
    return counts.select("source_name", "run_at", "model", *ACTIONS)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned change feed of product inserts and updates, excluding no-op updates."""
    return _product_history(spark, data_dir).selectExpr(
        "id",
        "etl_version AS version",
        "IF(etl_action = 'inserted', 'insert', 'update') AS action",
        "source_name",
        "run_at",
        "price",
        "stock",
        "etl_previous.price AS previous_price",
        "etl_replaced_at AS replaced_at",
    )


def merge_changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product updates per column to find volatile columns that defeat hash-based change detection."""
    counts = drift.count_column_changes(_product_history(spark, data_dir), PRODUCT)
    return counts.withColumnRenamed("keys_changed", "products_changed")


def stale_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published tickers that no longer appear in any response."""
    source_keys = read_model_rows(spark, data_dir, TICKERS, TICKER.only(*TICKER.keys))
    stale = drift.find_rows_missing_from_source(
        read_initial_target(spark, data_dir, TICKER), source_keys, TICKER
    )
    return stale.select(*TICKER.keys, "name", "active", "last_loaded_at")


def stale_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that remain published but are missing from their product's latest source record."""
    stage = stage_endpoint(spark, data_dir, PRODUCTS.without_texts())
    reviews = stage.accepted(REVIEW).select(*RUN_KEYS, *REVIEW.keys, "rating")
    stale = drift.find_orphaned_children(
        stage.accepted(PRODUCT), reviews, REVIEW, {"product_id": "id"}
    )
    return select(
        stale,
        *REVIEW.keys,
        "rating",
        last_sent_at="run_at",
        product_sent_at="parent_run_at",
    )


def verify_stored_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published tickers edited outside the pipeline, which hash-based change detection would miss."""
    return drift.find_hash_mismatches(
        read_initial_target(spark, data_dir, TICKER), TICKER
    )


def evolve_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the charges table's schema to match its model and describe each resulting column."""
    table = create_seeded_warehouse(spark, data_dir, CHARGE).target(CHARGE)
    original_columns = table.current().columns
    ensure_target_schema(table, CHARGE)
    evolved = table.read()

    def get_column_origin(name: str) -> str:
        if name in ETL_COLUMNS:
            return "etl"
        if name not in original_columns:
            return "added"
        return "kept" if name in CHARGE.columns else "retired"

    descriptions = ", ".join(f"""named_struct(
            'column_name', {literal(name)}, 'data_type', '{data_type}', 'origin', '{get_column_origin(name)}',
            'row_count', count(*), 'filled_rows', count({quoted(name)})
        )""" for name, data_type in evolved.dtypes)
    return aggregate(evolved, [], described=f"array({descriptions})").selectExpr(
        "inline(described)"
    )


def _product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = stage_endpoint(spark, data_dir, PRODUCTS)
    scratch = ScratchDir.until_exit(spark)
    classified = classify_changes(
        stage.accepted(PRODUCT), PRODUCT, scratch, stage.run_count
    )
    return change_history(classified, PRODUCT, scratch, stage.run_count)
