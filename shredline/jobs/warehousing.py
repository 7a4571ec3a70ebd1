"""Jobs on a persistent warehouse: incremental loads, plus audits, lookups and reports that read its tables."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import PRODUCTS, TICKERS, bookings
from shredline.catalog.geo import LOCATION
from shredline.catalog.quotes import TICKER
from shredline.catalog.shop import PRODUCT, REVIEW
from shredline.functions.sql_text import timestamp_literal
from shredline.jobs.common import read_backlog, read_target, create_seeded_warehouse
from shredline.loading import load_all, load_backlog
from shredline.operators.frames import aggregate, select, union_all
from shredline.plans import Registry
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone

_FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)

PRODUCTION_COMPARISON_SQL = """
    SELECT older = 0 AS not_older, unchanged / known AS unchanged_share
    FROM (
        SELECT
            count(stored.ticker) AS known,
            count_if(sent.last_updated_utc < stored.last_updated_utc) AS older,
            count_if(sent.etl_row_hash = stored.etl_row_hash) AS unchanged
        FROM {table} AS sent
        LEFT JOIN tickers AS stored ON stored.ticker = sent.ticker AND stored.market = sent.market
    )
"""

CATEGORY_REPORT_SQL = """
    SELECT
        category,
        count(*) AS product_count,
        count(etl_updated_at) AS updated_products,
        count_if(product_id IS NULL) AS unreviewed_products,
        coalesce(sum(review_count), 0) AS review_count,
        sum(stars) / sum(review_count) AS mean_review_rating
    FROM products LEFT JOIN (
        SELECT product_id, count(*) AS review_count, sum(double(rating)) AS stars FROM reviews GROUP BY product_id
    ) ON product_id = id
    GROUP BY category
"""


def load_in_instalments(
    spark: SparkSession, data_dir: str, first_load_at: datetime = _FEBRUARY
) -> DataFrame:
    """Run three incremental catalogue loads and return a snapshot of the products after each.

    The first load sees responses that landed on time (within an hour of their run) and before
    ``first_load_at``. The second sees all on-time responses, and the third adds late arrivals. After
    each load, the tables match the result of loading the same responses at once.
    """
    warehouse = Warehouse.fresh(spark)
    backlog = read_backlog(spark, data_dir, PRODUCTS)
    on_time_filter = "landed_at < run_at + INTERVAL 1 HOUR"

    def load_and_snapshot(batch_number: int, batch_filter: str) -> DataFrame:
        load_backlog(
            warehouse, replace(backlog, responses=backlog.responses.where(batch_filter))
        )
        reviews = warehouse.target(REVIEW).read().withColumnRenamed("product_id", "id")
        review_counts = aggregate(reviews, ["id"], review_count="count(*)")
        products = read_target(warehouse, PRODUCT).join(review_counts, "id", "left")
        return products.fillna(0, ["review_count"]).selectExpr(
            f"{batch_number} AS instalment", "*"
        )

    batch_filters = [
        f"{on_time_filter} AND landed_at < {timestamp_literal(first_load_at)}",
        on_time_filter,
        "true",
    ]
    return union_all(load_and_snapshot(*batch) for batch in enumerate(batch_filters, 1))


def query_published_tables(
    spark: SparkSession,
    data_dir: str,
    report: str = CATEGORY_REPORT_SQL,
    first_load_at: datetime = _FEBRUARY,
) -> DataFrame:
    """Load the catalogue's earlier runs, then the rest, and run a SQL report that references tables by name."""
    warehouse = Warehouse.fresh(spark)
    backlog = read_backlog(spark, data_dir, PRODUCTS)
    load_backlog(
        warehouse, backlog.where(f"run_at < {timestamp_literal(first_load_at)}")
    )
    load_backlog(warehouse, backlog)
    return warehouse.sql(report)


def audit_against_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tickers, auditing each run against the production table, and return the audit results.

    A run is rejected if it contains an older version of a stored ticker. A run that matches no
    stored ticker is also rejected, because the audit divides by zero.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, TICKER)
    endpoint = replace(
        TICKERS,
        models=[replace(TICKER, audit=PRODUCTION_COMPARISON_SQL)],
        incremental=False,
    )
    return select(
        load_backlog(warehouse, read_backlog(spark, data_dir, endpoint)).runs,
        "source_name",
        "run_at",
        "outcome",
        not_older="int(audit_values['not_older'])",
        unchanged_share="audit_values['unchanged_share']",
        rows_published="rows_published",
    )


def load_list_then_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bookings, then load and return the locations of the client addresses in the published table."""
    warehouse = Warehouse.fresh(spark)
    load_all(
        Registry([bookings.SERVICE]), LandingZone(spark, data_dir), warehouse
    ).raise_errors()
    return read_target(warehouse, LOCATION)
