"""Incremental loads, where each run resumes from the watermark of its source's last published run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import CHARGES, PRODUCTS, TICKERS
from shredline.catalog.bookings import BOOKING, BOOKINGS
from shredline.catalog.quotes import TICKER
from shredline.jobs.common import (
    read_backlog,
    for_each_endpoint,
    build_page_index,
    read_target,
    create_seeded_warehouse,
    read_initial_watermarks,
)
from shredline.loading import Load, load_backlog
from shredline.operators.frames import RUN_KEYS, aggregate, select
from shredline.operators.merge import ACTIONS, classify_changes, count_actions
from shredline.operators.scans import scan_pages
from shredline.operators.watermarks import (
    COMMITTED_WATERMARK,
    WATERMARK_COLUMNS,
    WATERMARK_KEYS,
)
from shredline.plans import Endpoint
from shredline.sinks.folders import ScratchDir
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone


def load_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tickers from their committed watermarks into the existing table, and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir, TICKER, watermarks=True)
    load_backlog(warehouse, read_backlog(spark, data_dir, TICKERS))
    return read_target(warehouse, TICKER)


def commit_ticker_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tickers, and return the watermark table with its staged and committed values."""
    warehouse = create_seeded_warehouse(spark, data_dir, watermarks=True)
    load_backlog(warehouse, read_backlog(spark, data_dir, TICKERS))
    return warehouse.watermarks().read().select(*WATERMARK_COLUMNS)


def load_products_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products from the last published offset, and return each run's watermarks."""
    return _load_from_watermarks(spark, data_dir, PRODUCTS)


def load_charges_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load charges from the last cursor, rereading its page, and return each run's watermarks."""
    return _load_from_watermarks(spark, data_dir, CHARGES)


def load_audited_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bookings incrementally with an audit, and return each run's watermarks and change counts.

    A run with an overpaid booking is rejected without advancing the watermark, so its records are reread.
    """
    load = Load.begin(Warehouse.fresh(spark), read_backlog(spark, data_dir, BOOKINGS))
    changes = classify_changes(
        load.stage.accepted(BOOKING), BOOKING, load.scratch, load.stage.run_count
    )
    action_counts = ScratchDir.until_exit(spark).save(count_actions(changes))
    load.publish()
    runs = (
        load.finish()
        .runs.join(action_counts, list(RUN_KEYS), "left")
        .fillna(0, ACTIONS)
    )
    return runs.select(
        "source_name", "run_at", "mark_before", "outcome", *ACTIONS, "mark_after"
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each paginated source's resume position and whether it has an uncommitted watermark."""
    zone = LandingZone(spark, data_dir)
    landed_runs = for_each_endpoint(
        spark,
        [PRODUCTS, CHARGES, TICKERS],
        lambda endpoint: zone.responses(endpoint).select(*RUN_KEYS),
    )
    run_stats = aggregate(
        landed_runs, WATERMARK_KEYS, runs="count(DISTINCT run_at)", last="max(run_at)"
    )
    return select(
        read_initial_watermarks(spark, data_dir).join(
            run_stats, list(WATERMARK_KEYS), "full"
        ),
        *WATERMARK_KEYS,
        resume_from=COMMITTED_WATERMARK,
        uncommitted=f"coalesce(watermark_staged, '') != '' AND NOT watermark_staged <=> {COMMITTED_WATERMARK}",
        runs="coalesce(runs, 0)",
        last_run_at="last",
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paginated run's high-water mark from a full scan, to bootstrap incremental loads."""
    scratch = ScratchDir.until_exit(spark)

    def scan_high_water_marks(endpoint: Endpoint) -> DataFrame:
        scan = scan_pages(
            build_page_index(spark, data_dir, endpoint, scratch),
            endpoint.paging,
            scratch,
        )
        return scan.runs.selectExpr(
            "source_name", "run_at", "fault IS NULL AS scan_ok", "high_water"
        )

    return for_each_endpoint(spark, [PRODUCTS, CHARGES, TICKERS], scan_high_water_marks)


def _load_from_watermarks(
    spark: SparkSession, data_dir: str, endpoint: Endpoint
) -> DataFrame:
    """Run an incremental load, and return its run log with the first model's published row counts."""
    warehouse = create_seeded_warehouse(spark, data_dir, watermarks=True)
    report = load_backlog(
        warehouse, read_backlog(spark, data_dir, replace(endpoint, incremental=True))
    )
    return select(
        report.runs,
        "source_name",
        "run_at",
        "mark_before",
        "outcome",
        rows_published=f"IF(outcome = 'ok', row_counts['{endpoint.models[0].name}'], 0)",
        mark_after="mark_after",
    )
