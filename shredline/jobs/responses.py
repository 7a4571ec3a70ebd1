"""Jobs on raw responses: record extraction, quarantine, retry recovery and landing latency."""

from pyspark.sql import DataFrame, SparkSession

from shredline import catalog
from shredline.functions.json_values import field_count, json_type
from shredline.functions.oversized_json import to_json_text
from shredline.jobs.common import read_parsed_responses, for_each_endpoint
from shredline.operators import answers
from shredline.operators.frames import aggregate, select
from shredline.operators.monitoring import summarise_landing_latency, recovery_by_status
from shredline.operators.shred import IS_VALID, shred
from shredline.plans import Endpoint, Model
from shredline.sinks.folders import new_shared_path
from shredline.sinks.warehouse import Warehouse
from shredline.sources.http import RETRIABLE_STATUSES
from shredline.sources.landing import LandingZone


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unpaginated responses into a Parquet table with one JSON record per row, for later shredding."""

    def extract_endpoint_records(endpoint: Endpoint) -> DataFrame:
        return select(
            answers.extract_records(
                read_parsed_responses(spark, data_dir, endpoint), endpoint
            ),
            "response_id",
            "position",
            "source_name",
            "run_at",
            json_type=json_type("record"),
            field_count=field_count("record"),
            record_json=to_json_text("record"),
        )

    endpoints = [
        catalog.POSTS,
        catalog.CHARACTERS,
        catalog.INVOICES,
        catalog.TRANSACTIONS,
    ]
    raw_records = for_each_endpoint(spark, endpoints, extract_endpoint_records)
    path = new_shared_path(spark, "raw-records")
    raw_records.write.partitionBy("endpoint_name").parquet(path)
    return (
        spark.read.schema(raw_records.schema).parquet(path).select(*raw_records.columns)
    )


def unreadable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable responses and report why each failed and whether it is retriable."""
    zone = LandingZone(spark, data_dir)

    def find_unreadable(endpoint: Endpoint) -> DataFrame:
        return answers.get_unreadable_responses(zone.responses(endpoint), endpoint)

    quarantine = Warehouse.fresh(spark).quarantine("responses")
    quarantine.append(for_each_endpoint(spark, catalog.LISTINGS, find_unreadable))
    return select(
        quarantine.read(),
        "endpoint_name",
        "response_id",
        "source_name",
        "run_at",
        "http_status",
        reason="fault",
        retriable=f"http_status IS NULL OR http_status IN {RETRIABLE_STATUSES}",
        attempts="attempts",
    )


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeed per failure status, to decide which statuses are worth retrying."""
    zone = LandingZone(spark, data_dir)
    return for_each_endpoint(
        spark, catalog.LISTINGS, lambda ep: recovery_by_status(zone.responses(ep), ep)
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long runs take to land completely, to decide how long a load should wait for them."""
    zone = LandingZone(spark, data_dir)
    return for_each_endpoint(
        spark,
        catalog.LISTINGS,
        lambda ep: summarise_landing_latency(zone.responses(ep)),
    )


def describe_body_files(
    files: DataFrame, endpoint: Endpoint, model: Model
) -> DataFrame:
    """Report each body file's size, JSON validity, record count and valid row count.

    Args:
        files: Responses from :func:`shredline.sources.landing.read_body_files`.
        endpoint: The endpoint that the bodies came from.
        model: The endpoint model used to shred and validate the records.
    """
    pages = select(
        answers.parse_pages(files, endpoint), "*", well_formed="document IS NOT NULL"
    )
    file_columns = ["body_bytes", "well_formed", "record_count"]
    rows = shred(pages, endpoint, model, keep=file_columns, outer=True)
    return aggregate(
        rows, ["response_id", *file_columns], valid_rows=f"count_if({IS_VALID})"
    )
