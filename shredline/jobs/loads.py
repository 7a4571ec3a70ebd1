"""Full loads from landed responses to target tables.

An entire run is rejected if its scan fails, any model has an invalid row or a duplicate key, or an
audit query fails. Accepted runs are upserted in run order: new keys are inserted, existing rows are
updated only if their hash differs, and nothing is deleted.
"""

from dataclasses import replace
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from shredline import catalog
from shredline.catalog import billing, cast, forum, geo, payments, quotes, shop, weather
from shredline.catalog.counted_pages import TotalCountPaging
from shredline.functions.sql_text import literal
from shredline.jobs.common import (
    read_backlog,
    read_target,
    create_seeded_warehouse,
    with_model_name,
)
from shredline.loading import Summary, load_all, load_backlog, load_source
from shredline.loading.lenient import load_leniently
from shredline.operators.audits import count_key_conflicts
from shredline.operators.frames import RUN_KEYS, aggregate, select, union_all
from shredline.plans import Endpoint, Model, register_paging
from shredline.plans.declared import parse_paging, registry_from_json
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an unpaginated endpoint whose body is an array of records, and return the posts."""
    return _load_and_read(spark, data_dir, catalog.POSTS, forum.POST)


def load_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a GraphQL endpoint, unwrapping its response envelope, and return the characters."""
    return _load_and_read(spark, data_dir, catalog.CHARACTERS, cast.CHARACTER)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products and reviews from an offset-paginated endpoint, and return the products."""
    return _load_and_read(spark, data_dir, catalog.PRODUCTS, shop.PRODUCT)


def load_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the products endpoint, and return the reviews with their product ids."""
    return _load_and_read(spark, data_dir, catalog.PRODUCTS, shop.REVIEW)


def load_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cursor-paginated payments endpoint, and return the 50-column charges table."""
    return _load_and_read(spark, data_dir, catalog.CHARGES, payments.CHARGE)


def load_weather_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four weather tables, and return the conditions per location and time."""
    return _load_and_read(spark, data_dir, catalog.WEATHER, weather.CURRENT)


def load_weather_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four weather tables, and return the precipitation forecast per minute."""
    return _load_and_read(spark, data_dir, catalog.WEATHER, weather.MINUTELY)


def load_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four weather tables, and return the latest forecast for each hour."""
    return _load_and_read(spark, data_dir, catalog.WEATHER, weather.HOURLY)


def load_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four weather tables, and return the daily forecast with flattened temperatures."""
    return _load_and_read(spark, data_dir, catalog.WEATHER, weather.DAILY)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs whose item prices sum to each transaction's total, and return the items."""
    return _load_and_read(
        spark, data_dir, catalog.TRANSACTIONS, billing.TRANSACTION_ITEM
    )


def load_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoices, lines and payments, and return the payments with their invoice and line keys."""
    return _load_and_read(spark, data_dir, catalog.INVOICES, billing.INVOICE_PAYMENT)


def load_decimals_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load invoices with a date column and a decimal total, which avoids rounding errors."""
    endpoint = replace(catalog.INVOICES, models=[billing.EXACT_INVOICE])
    return _load_and_read(spark, data_dir, endpoint, billing.EXACT_INVOICE)


def load_with_custom_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products with custom pagination that requires every page up to the total; return the run log."""
    register_paging("counted", TotalCountPaging)
    endpoint = replace(
        catalog.PRODUCTS, paging=parse_paging({"kind": "counted", "page_size": 10})
    )
    report = load_backlog(
        Warehouse.fresh(spark), read_backlog(spark, data_dir, endpoint)
    )
    return report.runs.select(
        "source_name", "run_at", "reported_total", "outcome", "rows_published"
    )


def load_lookups_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load locations from lookups that pass the input IP address in the URL path."""
    return _load_and_read(spark, data_dir, catalog.LOOKUPS_BY_PATH, geo.LOCATION)


def load_lookups_by_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load locations from lookups that pass the input IP address as a query parameter."""
    return _load_and_read(spark, data_dir, catalog.LOOKUPS_BY_PARAMS, geo.LOCATION)


def load_charges_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load charges with schema evolution, adding new columns and keeping the one the model dropped."""
    warehouse = create_seeded_warehouse(spark, data_dir, payments.CHARGE)
    load_backlog(warehouse, read_backlog(spark, data_dir, catalog.CHARGES))
    return read_target(warehouse, payments.CHARGE, "invoice_ref")


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every scheduled source into the existing tables, and return the run log."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, payments.CHARGE, quotes.TICKER, watermarks=True
    )
    summary = load_all(catalog.SCHEDULED, LandingZone(spark, data_dir), warehouse)
    summary.raise_errors()
    return summary.run_log().select(
        "endpoint_name", "source_name", "run_at", "outcome", "rows_published", "message"
    )


def load_one_source(
    spark: SparkSession,
    data_dir: str,
    source: str = "billing-main",
    endpoint: str | None = None,
) -> DataFrame:
    """Load one source, or one of its endpoints, and return load statistics per table."""
    warehouse = Warehouse.fresh(spark)
    zone = LandingZone(spark, data_dir)
    return _table_totals(
        warehouse, load_source(catalog.REGISTRY, zone, warehouse, source, endpoint)
    )


def load_declared_endpoint(
    spark: SparkSession, data_dir: str, declaration: str | None = None
) -> DataFrame:
    """Load the endpoints in a JSON declaration, and return load statistics per table.

    The default declaration loads the landed invoices into two dedicated tables, with a length
    limit, field validation rules and an audit query across both.
    """
    declaration = declaration or files(catalog).joinpath("receivables.json").read_text(
        "utf-8"
    )
    warehouse = Warehouse.fresh(spark)
    summary = load_all(
        registry_from_json(declaration), LandingZone(spark, data_dir), warehouse
    )
    return _table_totals(warehouse, summary)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products and reviews in lenient mode, and return each run's row counts by outcome."""
    counts = load_leniently(
        Warehouse.fresh(spark), read_backlog(spark, data_dir, catalog.PRODUCTS)
    )
    return counts.selectExpr("source_name", "* EXCEPT (source_name)")


def stage_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products, and report whether each run's staging tables were cleaned up or retained.

    Retained rows are counted directly from the retained staging table. Unreadable or invalid runs
    are never fully staged, so they retain no rows.
    """
    warehouse = Warehouse.fresh(spark)
    runs = load_backlog(warehouse, read_backlog(spark, data_dir, catalog.PRODUCTS)).runs

    def get_stage_states(model: Model) -> DataFrame:
        retained_counts = aggregate(
            warehouse.kept_stage(model).read(), RUN_KEYS, kept="count(*)"
        )
        return select(
            runs.join(retained_counts, list(RUN_KEYS), "left"),
            "source_name",
            "run_at",
            stage_table=literal(model.stage_name),
            state="IF(outcome = 'ok', 'retired', 'kept')",
            rows_staged=f"IF(outcome = 'ok', row_counts[{literal(model.name)}], coalesce(kept, 0))",
        )

    return union_all(map(get_stage_states, catalog.PRODUCTS.models))


def kept_stage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products, and count key conflicts in staging tables retained because of duplicate keys.

    ``conflicting_keys`` counts the duplicate keys whose rows differ. If there are none, the API
    only sent exact duplicates; otherwise the model's key is too coarse.
    """
    warehouse = Warehouse.fresh(spark)
    load_backlog(warehouse, read_backlog(spark, data_dir, catalog.PRODUCTS))
    return union_all(
        with_model_name(
            count_key_conflicts(warehouse.kept_stage(model).read(), model.keys), model
        )
        for model in catalog.PRODUCTS.models
    )


def _load_and_read(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, model: Model
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    load_backlog(warehouse, read_backlog(spark, data_dir, endpoint))
    return read_target(warehouse, model)


def _table_totals(warehouse: Warehouse, summary: Summary) -> DataFrame:
    summary.raise_errors()
    return union_all(
        aggregate(
            warehouse.target(model).read(),
            [],
            model=literal(model.name),
            endpoint_name=literal(report.endpoint.name),
            runs_accepted=f"{report.accepted}L",
            runs_refused=f"{report.refused}L",
            target_rows="count(*)",
            updated_rows="count(etl_updated_at)",
        )
        for report in summary.reports
        for model in report.endpoint.models
    )
