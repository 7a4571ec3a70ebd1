"""Single-pass approximate profiling of a backlog, for sizing merges and choosing keys and limits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import CHARGES, PRODUCTS, TICKERS, WEATHER, payments, weather
from shredline.jobs.common import for_each_endpoint, for_each_model, read_model_rows
from shredline.operators.profiling import (
    estimate_keys,
    estimate_quantiles,
    profile_columns,
)
from shredline.operators.shred import IS_VALID
from shredline.plans import Model


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the backlog's distinct key count for each large table, reading only key columns."""

    def estimate_valid_keys(df: DataFrame, model: Model) -> DataFrame:
        return estimate_keys(df.where(IS_VALID), model)

    large_endpoints = [
        endpoint.keys_only() for endpoint in (PRODUCTS, CHARGES, TICKERS)
    ]
    large_endpoints.append(WEATHER.keys_only(weather.HOURLY))
    estimate_endpoint_keys = partial(
        for_each_model, spark, data_dir, compute=estimate_valid_keys
    )
    return for_each_endpoint(spark, large_endpoints, estimate_endpoint_keys).drop(
        "endpoint_name"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate charge amount quantiles per currency to help set audit thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    charges = _read_valid_charges(
        spark, data_dir, payments.CHARGE.without_texts(but=["currency"])
    )
    return estimate_quantiles(charges, "amount", ["currency"], quantiles)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, lengths and distinct values of each charge column to help choose keys and limits."""
    return profile_columns(
        _read_valid_charges(spark, data_dir, payments.CHARGE), payments.CHARGE
    )


def _read_valid_charges(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    return read_model_rows(spark, data_dir, CHARGES, model).where(IS_VALID)
