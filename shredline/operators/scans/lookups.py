"""Scan lookup endpoints, which receive one request per row of a query."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shredline.functions.sql_text import literal
from shredline.functions.urls import build_query_url, build_path_url
from shredline.operators.frames import RUN_KEYS, aggregate, attach, run_query, select
from shredline.operators.scans.index import PAGE, PageIndex, Scan
from shredline.plans import LookupPaging
from shredline.sinks.folders import ScratchDir


def lookup_url(paging: LookupPaging, columns: list[str]) -> str:
    """Build the SQL expression for a row's request URL, which is null if any value column is null."""
    if paging.value_in == "path":
        return build_path_url(paging.url)
    return build_query_url(paging.url, columns)


def lookup_responses(responses: DataFrame, paging: LookupPaging) -> DataFrame:
    """Filter responses by the lookup's fixed URL prefix and suffix to avoid parsing unrelated ones."""
    if paging.value_in == "params":
        return responses.where(f"startswith(request, {literal(paging.url)})")
    prefix = paging.url.partition("{")[0]
    suffix = paging.url.rpartition("}")[2]
    return responses.where(
        f"startswith(request, {literal(prefix)}) AND endswith(request, {literal(suffix)})"
    )


def lookup_requests(
    paging: LookupPaging, tables: Mapping[str, DataFrame], runs: DataFrame
) -> DataFrame:
    """Return the run keys and ``request`` URL for each lookup query row, including duplicates."""
    query = paging.query
    tables = {**tables, "runs": runs}
    for name in tables:
        query = query.replace(f"{{{name}}}", name)
    rows = run_query(runs.sparkSession, query, tables)
    if "run_at" not in rows.columns:
        rows = rows.distinct().join(runs, "source_name")
    value_columns = [name for name in rows.columns if name not in RUN_KEYS]
    return select(rows, *RUN_KEYS, request=lookup_url(paging, value_columns))


def scan_lookups(index: PageIndex, requests: DataFrame, scratch: ScratchDir) -> Scan:
    """Match each run's requests to responses, failing the run if any is missing or unreadable."""
    responses = index.pages.select(*PAGE, "fault")
    joined = scratch.save(
        requests.distinct().join(responses, [*RUN_KEYS, "request"], "left")
    )
    error_expr = (
        "IF(response_id IS NULL, ' has no answer', ' is unreadable: ' || fault)"
    )
    runs = aggregate(joined, RUN_KEYS, fault=f"min(concat(request, {error_expr}))")
    selected_pages = attach(
        joined.where("response_id IS NOT NULL"),
        runs.where("fault IS NULL"),
        RUN_KEYS,
        "semi",
    )
    return Scan(
        runs=select(runs, "*", high_water=literal(None)),
        pages=select(selected_pages, *PAGE, first_position="0"),
    )
