"""Scan endpoints where each page provides the cursor or URL of the next page."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shredline.functions.sql_text import literal
from shredline.operators.answers import REQUEST_KEYS, request_key
from shredline.operators.chains import follow_links
from shredline.operators.frames import RUN_KEYS, aggregate, select, union_all
from shredline.operators.scans.index import PAGE, PageIndex, Scan
from shredline.plans import ChainPaging, CursorPaging
from shredline.sinks.folders import ScratchDir

_SUCCEEDED = "ending IN ('blank', 'no_link')"


@dataclass(frozen=True)
class ChainScan(Scan):
    """The result of a link-based scan.

    ``pages`` also includes ``page_number``. ``runs`` also includes ``last_request`` and
    ``is_waiting``, which is true if no response has landed for that request.

    Attributes:
        visits: Every request made, with its run's termination reason: blank, broken, no_link or
            loop. Includes requests from failed runs and any final request with no response.
    """

    visits: DataFrame


def chain_high_water(
    last_request: str, ends_without_link: str, paging: ChainPaging
) -> str:
    """Build the SQL expression for the high watermark of a successful link-based scan.

    A cursor is kept even if its page was blank, since new records will appear there. A URL is
    kept only if pagination ended because its page had no next link.
    """
    if isinstance(paging, CursorPaging):
        return f"nullif({last_request}, {literal(paging.first)})"
    return f"IF({ends_without_link}, {last_request}, NULL)"


def scan_chain(index: PageIndex, paging: ChainPaging, scratch: ScratchDir) -> ChainScan:
    """Follow each run's links from its watermark or first page and select the filled pages."""
    path = follow_links(
        _build_chain_nodes(index.pages, paging), RUN_KEYS, scratch, index.size + 1
    )
    path = select(
        path,
        *PAGE,
        page_number="step - 1",
        is_last="node = last.node",
        last_request="IF(last.link IS NULL, last.request, last.next_request)",
        is_waiting="last.link IS NOT NULL AND NOT loops",
        ending="""CASE
            WHEN loops THEN 'loop'
            WHEN last.state = 'broken' THEN 'broken'
            WHEN last.state = 'filled' AND last.link IS NULL THEN 'no_link'
            ELSE 'blank'
        END""",
    )
    path = scratch.save(path)
    selected_pages = path.where(f"record_count > 0 AND {_SUCCEEDED}")
    return ChainScan(
        runs=_summarise_runs(path, paging),
        pages=select(selected_pages, *PAGE, "page_number", first_position="0"),
        visits=_build_visits(path),
    )


def _summarise_runs(path: DataFrame, paging: ChainPaging) -> DataFrame:
    high_water_expr = chain_high_water("last_request", "ending = 'no_link'", paging)
    return select(
        path.where("is_last"),
        *RUN_KEYS,
        "last_request",
        "is_waiting",
        fault="""CASE ending
            WHEN 'broken' THEN concat(nvl('page ' || last_request, 'the first page'), ' is broken')
            WHEN 'loop' THEN concat('the links return to page ', last_request)
        END""",
        high_water=f"IF({_SUCCEEDED}, {high_water_expr}, NULL)",
    )


def _build_visits(path: DataFrame) -> DataFrame:
    completed_requests = path.where("page_number >= 0").select(
        *RUN_KEYS, "ending", "page_number", "request", "record_count"
    )
    pending_requests = select(
        path.where("is_last AND is_waiting"),
        *RUN_KEYS,
        "ending",
        page_number="page_number + 1",
        request="last_request",
        record_count="0",
    )
    return completed_requests.unionByName(pending_requests)


def _build_chain_nodes(pages: DataFrame, paging: ChainPaging) -> DataFrame:
    """Build a linked node per page, plus a start node per run that links to its first request.

    If the watermark page is skipped on resume, the start node inherits its link and broken state.
    """
    should_skip = "max(mark) IS NOT NULL" if paging.resume == "skip" else "false"
    start_nodes = aggregate(
        pages,
        RUN_KEYS,
        request="max(mark)",
        state=f"IF({should_skip} AND any(request = mark AND state = 'broken'), 'broken', 'blank')",
        next_request=f"""IF(
            {should_skip}, max(link) FILTER (WHERE request = mark), coalesce(max(mark), {literal(paging.first)})
        )""",
        always_links=f"NOT {should_skip}",
    )
    page_nodes = select(
        pages,
        *REQUEST_KEYS,
        "request",
        "response_id",
        "state",
        record_count="IF(state = 'filled', record_count, 0)",
        next_request="IF(state = 'filled', link, NULL)",
    )
    return select(
        union_all([page_nodes, start_nodes]),
        *PAGE,
        "state",
        "next_request",
        node="coalesce(request_key, 'start')",
        link=f"IF(always_links OR next_request IS NOT NULL, {request_key('next_request')}, NULL)",
        is_start="request_key IS NULL",
    )
