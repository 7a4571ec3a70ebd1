"""Jobs for lookups (one request per input row): URL generation, enrichment and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import LOOKUPS_BY_PATH
from shredline.catalog.geo import (
    PARAMS_PAGING,
    PATH_PAGING,
    INPUT_SCHEMA,
    INPUT_TABLE,
    LOCATION,
)
from shredline.operators.answers import parse_latest_responses
from shredline.operators.frames import RUN_KEYS, aggregate, select
from shredline.operators.scans import lookup_responses, lookup_url
from shredline.operators.shred import IS_VALID, shred
from shredline.sources.landing import LandingZone

_REQUEST_KEYS = [*RUN_KEYS, "request"]


def lookup_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the path and query-parameter URLs for each distinct IP address and site in the inputs."""
    inputs = (
        LandingZone(spark, data_dir)
        .table(INPUT_TABLE, INPUT_SCHEMA)
        .where("ip IS NOT NULL")
    )
    lookup_columns = ["ip", "site"]
    input_counts = aggregate(
        select(inputs, "ip", site="coalesce(site, '')"), lookup_columns, rows="count(*)"
    )
    return select(
        input_counts,
        *lookup_columns,
        path_url=lookup_url(PATH_PAGING, lookup_columns),
        params_url=lookup_url(PARAMS_PAGING, lookup_columns),
        input_rows="rows",
    )


def lookup_enrich_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each input row with the location from its lookup, or the reason it has none.

    Each response is parsed once and joined as one narrow row, so Spark can split the inputs for
    a skewed IP address across several tasks. Rows with a null IP address bypass the join.
    """
    zone = LandingZone(spark, data_dir)
    inputs = zone.table(INPUT_TABLE, INPUT_SCHEMA)
    pages = parse_latest_responses(
        lookup_responses(zone.responses(LOOKUPS_BY_PATH), PATH_PAGING), LOOKUPS_BY_PATH
    )
    locations = shred(
        pages, LOOKUPS_BY_PATH, LOCATION, keep=["request", "fault"], outer=True
    )
    lookup_results = select(
        locations,
        *_REQUEST_KEYS,
        answered=f"IF(fault IS NULL, IF({IS_VALID}, 'found', 'invalid'), 'unreadable')",
        found=f"IF({IS_VALID}, struct(id, country, city), NULL)",
    )
    inputs_with_ip = select(
        inputs.where("ip IS NOT NULL"), "*", request=lookup_url(PATH_PAGING, ["ip"])
    )
    enriched = select(
        inputs_with_ip.join(lookup_results, _REQUEST_KEYS, "left"),
        "input_id",
        "ip",
        state="coalesce(answered, 'unanswered')",
        location_id="found.id",
        country="found.country",
        city="found.city",
    )
    inputs_without_ip = select(
        inputs.where("ip IS NULL"), "input_id", "ip", state="'no_ip'"
    )
    return enriched.unionByName(inputs_without_ip, allowMissingColumns=True)


def lookup_unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expected requests with no landed response, and responses with no matching input."""
    zone = LandingZone(spark, data_dir)
    ip_counts = aggregate(
        zone.table(INPUT_TABLE, INPUT_SCHEMA).where("ip IS NOT NULL"),
        [*RUN_KEYS, "ip"],
        input_rows="count(*)",
    )
    urls_expr = f"explode(array({lookup_url(PATH_PAGING, ['ip'])}, {lookup_url(PARAMS_PAGING, ['ip'])}))"
    expected = select(ip_counts, *RUN_KEYS, "input_rows", request=urls_expr)
    landed = aggregate(
        zone.responses(LOOKUPS_BY_PATH),
        _REQUEST_KEYS,
        attempts="count(DISTINCT response_id)",
    )
    return select(
        expected.join(landed, _REQUEST_KEYS, "full").where(
            "input_rows IS NULL OR attempts IS NULL"
        ),
        "source_name",
        "run_at",
        request_url="request",
        problem="IF(attempts IS NULL, 'unanswered', 'unrequested')",
        input_rows="coalesce(input_rows, 0)",
        attempts="coalesce(attempts, 0)",
    )
