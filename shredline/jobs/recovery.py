"""Recovery jobs: a full refresh and simulated restarts of interrupted loads."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import INVOICES, TICKERS
from shredline.catalog.billing import INVOICE, INVOICE_LINE
from shredline.catalog.quotes import TICKER
from shredline.functions.hashing import to_hex
from shredline.functions.sql_text import timestamp_literal
from shredline.jobs.common import read_backlog, read_target, create_seeded_warehouse
from shredline.loading import Load, load_backlog
from shredline.operators.frames import select
from shredline.sinks.warehouse import Warehouse


def rebuild_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tickers table from full scans of every landed run, e.g. after fixing its model."""
    warehouse = create_seeded_warehouse(spark, data_dir, TICKER)
    load_backlog(
        warehouse,
        read_backlog(spark, data_dir, replace(TICKERS, incremental=False)),
        reset=True,
    )
    return read_target(warehouse, TICKER)


def restart_before_commit(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Interrupt a ticker load between publishing and committing watermarks, then load the full backlog.

    The first load covers runs that started before ``stopped_at``. The second sees only persisted
    state, so it republishes those runs. The resulting table matches an uninterrupted load.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, TICKER, watermarks=True)
    backlog = read_backlog(spark, data_dir, TICKERS)
    Load.begin(
        warehouse, backlog.where(f"run_at < {timestamp_literal(stopped_at)}")
    ).publish()

    reopened_warehouse = Warehouse(spark, warehouse.path)
    load_backlog(reopened_warehouse, backlog)
    return read_target(reopened_warehouse, TICKER, "etl_row_hash").selectExpr(
        *TICKER.keys,
        "name",
        f"{to_hex('etl_row_hash')} AS row_hash",
        "etl_created_at",
        "etl_updated_at",
    )


def restart_between_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an invoice load after its first table, rerun it, and return lines joined to their invoices."""
    warehouse = Warehouse.fresh(spark)
    backlog = read_backlog(spark, data_dir, INVOICES)
    Load.begin(warehouse, backlog).publish([INVOICE])

    reopened_warehouse = Warehouse(spark, warehouse.path)
    load_backlog(reopened_warehouse, backlog)
    invoices = select(
        read_target(reopened_warehouse, INVOICE),
        "invoice_id",
        "customer_name",
        invoice_updated_at="etl_updated_at",
    )
    return read_target(reopened_warehouse, INVOICE_LINE).join(
        invoices, "invoice_id", "left"
    )
