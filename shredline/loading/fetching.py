"""Entry point for starting a new run of a source by fetching from its live service."""

from datetime import datetime

from shredline.functions.sql_text import timestamp_literal, literal
from shredline.loading.bookkeeping import LoadMetadataStore
from shredline.operators.frames import create_names_df, select
from shredline.operators.scans import lookup_requests
from shredline.plans import LookupPaging, Registry
from shredline.sinks.warehouse import Warehouse
from shredline.sources.fetch import Fetcher
from shredline.sources.http import HttpConfig
from shredline.sources.landing import LandingZone


def fetch_source(
    registry: Registry,
    landing_zone: LandingZone,
    warehouse: Warehouse,
    source: str,
    endpoint: str | None = None,
    *,
    run_at: datetime,
    http: HttpConfig = HttpConfig(),
) -> int:
    """Fetch one account, or all declared accounts of a service, and return the number of responses landed.

    Endpoints are fetched sequentially so that their combined traffic stays within the service's
    rate limit. Incremental endpoints resume from the watermarks committed in the warehouse. A
    service with no declared accounts is fetched under its own name. Lookup requests are assigned
    to the runs specified by their query.
    """
    selection = registry.select(source, endpoint)
    accounts = (
        [selection.account]
        if selection.account
        else selection.service.sources or [source]
    )
    runs_df = select(
        create_names_df(landing_zone.spark, "source_name", accounts),
        "*",
        run_at=timestamp_literal(run_at),
    )
    landed_count = 0
    for selected_endpoint in selection.endpoints:
        fetcher = Fetcher(selection.service, selected_endpoint, http)
        if isinstance(selected_endpoint.paging, LookupPaging):
            tables = landing_zone.inputs(
                selected_endpoint, warehouse.published(selected_endpoint.paging.query)
            )
            requests_df = lookup_requests(selected_endpoint.paging, tables, runs_df)
            landed_count += fetcher.fetch_lookups(
                landing_zone, requests_df.where(selection.condition)
            )
        elif selected_endpoint.incremental:
            runs_with_watermarks_df = runs_df.join(
                LoadMetadataStore(warehouse, selected_endpoint).marks(),
                "source_name",
                "left",
            )
            landed_count += fetcher.fetch_runs(landing_zone, runs_with_watermarks_df)
        else:
            landed_count += fetcher.fetch_runs(
                landing_zone, select(runs_df, "*", mark=literal(None))
            )
    return landed_count
