"""Jobs that profile API responses for schema discovery and drift detection."""

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import CHARGES, INVOICES, PRODUCTS, TICKERS, WEATHER
from shredline.functions.coercion import COERCIONS
from shredline.functions.json_values import JsonProjection, is_present, json_type
from shredline.functions.sql_text import literal
from shredline.jobs.common import read_parsed_responses, for_each_endpoint
from shredline.operators.answers import extract_records, get_latest_attempts
from shredline.operators.frames import select
from shredline.operators.json_paths import (
    profile_paths,
    suggest_columns,
    find_unmapped_paths,
)
from shredline.plans import Endpoint
from shredline.sinks.folders import ScratchDir
from shredline.sources.landing import LandingZone

# Fields known to arrive with inconsistent types or formats, by endpoint.
_AMBIGUOUS_FIELDS = {
    PRODUCTS.name: ("price", "stock"),
    CHARGES.name: ("amount", "paid"),
    TICKERS.name: ("active", "cik", "last_updated_utc"),
}


def json_path_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of every JSON path in product, charge and weather records."""
    zone = LandingZone(spark, data_dir)
    return for_each_endpoint(
        spark,
        [PRODUCTS, CHARGES, WEATHER],
        lambda endpoint: profile_paths(
            get_latest_attempts(zone.responses(endpoint)), endpoint
        ),
    )


def unmapped_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: JSON paths that no model maps, and when they first appeared."""
    zone = LandingZone(spark, data_dir)
    return for_each_endpoint(
        spark,
        [PRODUCTS, CHARGES, INVOICES],
        lambda endpoint: find_unmapped_paths(
            get_latest_attempts(zone.responses(endpoint)), endpoint
        ),
    )


def suggest_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a draft products model from all landed records: names, most common types and nullability."""
    responses = get_latest_attempts(LandingZone(spark, data_dir).responses(PRODUCTS))
    return suggest_columns(responses, PRODUCTS, ScratchDir.until_exit(spark))


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce the values of ambiguous fields to each candidate column type, to help choose a safe one."""

    def extract_raw_values(endpoint: Endpoint) -> DataFrame:
        field_names = _AMBIGUOUS_FIELDS[endpoint.name]
        projection = JsonProjection(tuple((name,) for name in field_names), "record")
        stack_args = ", ".join(
            f"{literal(name)}, {projection.at((name,)).sql}" for name in field_names
        )
        records = extract_records(
            read_parsed_responses(spark, data_dir, endpoint),
            endpoint,
            projection.spark_type,
        )
        return records.selectExpr(
            "response_id",
            "position",
            f"stack({len(field_names)}, {stack_args}) AS (field, raw)",
        )

    raw_values = for_each_endpoint(
        spark, [PRODUCTS, CHARGES, TICKERS], extract_raw_values
    )
    return select(
        raw_values.where(is_present("raw")),
        "endpoint_name",
        "response_id",
        "position",
        "field",
        json_type=json_type("raw"),
        **{
            f"as_{name}": COERCIONS[name]("raw")
            for name in ("int", "float", "str", "bool", "time")
        },
    )
