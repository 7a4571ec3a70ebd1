"""Load health and analytics reports built from landed responses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import CHARACTERS, CHARGES, POSTS, PRODUCTS, WEATHER, weather
from shredline.functions.times import epoch_to_date, hours_until
from shredline.jobs.common import (
    for_each_endpoint,
    compute_from_delivery,
    stage_endpoint,
)
from shredline.jobs.loads import load_charges
from shredline.loading.reading import ScanOutput
from shredline.operators import monitoring
from shredline.operators.audits import apply_audit_queries, assess_runs
from shredline.operators.frames import (
    RUN_KEYS,
    aggregate,
    attach,
    get_latest_records,
    select,
)
from shredline.plans import Endpoint
from shredline.sinks.folders import ScratchDir


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each endpoint's daily successes, failures and failing sources for alerting."""
    endpoints = [POSTS, CHARACTERS, WEATHER, PRODUCTS, CHARGES]
    return monitoring.summarise_days(_preview_run_log(spark, data_dir, endpoints))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time of each source's last publishable run and the number of failed runs since."""
    return monitoring.summarise_freshness(
        _preview_run_log(spark, data_dir, [POSTS, CHARACTERS, WEATHER, PRODUCTS])
    )


def charge_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals per currency and day, using the loaded table to avoid double-counting charges."""
    amount_columns = ("amount", "amount_captured", "amount_refunded")
    totals = aggregate(
        select(
            load_charges(spark, data_dir), "*", created_day=epoch_to_date("created")
        ),
        ["currency", "created_day"],
        charges="count(*)",
        disputed_charges="count_if(disputed)",
        **{name: f"sum(CAST({name} AS decimal(38, 0)))" for name in amount_columns},
    )
    return select(totals, "*", net_amount="amount_captured - amount_refunded")


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly temperature forecast error against later observations, by lead time in hours."""
    stage = stage_endpoint(spark, data_dir, WEATHER.without_texts())
    join_keys = ["latitude", "longitude", "hourly_dt"]
    observations = select(
        stage.accepted(weather.CURRENT),
        *RUN_KEYS,
        "latitude",
        "longitude",
        hourly_dt="current_dt",
        observed="current_temp",
    )
    latest_observations = get_latest_records(observations, join_keys, RUN_KEYS).drop(
        *RUN_KEYS
    )
    forecast_errors = select(
        attach(stage.accepted(weather.HOURLY), latest_observations, join_keys),
        lead_hours=hours_until("run_at", "hourly_dt"),
        error="temp - observed",
    )
    return aggregate(
        forecast_errors.where("error IS NOT NULL AND lead_hours >= 1"),
        ["lead_hours"],
        pairs="count(*)",
        mean_error="avg(error)",
        mean_abs_error="avg(abs(error))",
    )


def _preview_run_log(
    spark: SparkSession, data_dir: str, endpoints: Iterable[Endpoint]
) -> DataFrame:
    """Return the run log that loading the endpoints would write, without staging or publishing any rows."""
    scratch = ScratchDir.until_exit(spark)

    def assess(scan_output: ScanOutput) -> DataFrame:
        rows_by_model = {
            model.name: scan_output.rows(model) for model in scan_output.endpoint.models
        }
        assessed = assess_runs(scan_output.runs, rows_by_model, scan_output.endpoint)
        return apply_audit_queries(
            assessed, rows_by_model, scan_output.endpoint, scratch
        ).select(*RUN_KEYS, "outcome")

    return for_each_endpoint(
        spark,
        endpoints,
        lambda endpoint: compute_from_delivery(
            spark, data_dir, endpoint.without_texts(), assess
        ),
    )
