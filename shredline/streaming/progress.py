"""Track the progress of paginated runs whose pages may land out of order."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shredline.operators.answers import (
    REQUEST_KEYS,
    get_latest_attempts,
    summarise_responses,
)
from shredline.operators.frames import (
    RUN_KEYS,
    aggregate,
    filter_by_keys,
    select,
    union_all,
)
from shredline.operators.scans import PageIndex, is_page_offset, scan_chain
from shredline.plans import ChainPaging, Endpoint, OffsetPaging
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir
from shredline.sinks.table import Table
from shredline.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class RunProgress:
    """A ``foreachBatch`` handler that maintains one progress row per run of a paginated endpoint.

    It stores a narrow summary of each request's latest response and recomputes only the runs
    affected by a batch. As a result, a later response can supersede an earlier page, no run has
    to fit in one task's state, and replaying a batch is idempotent.
    """

    warehouse: Warehouse
    endpoint: Endpoint

    @property
    def checkpoint(self) -> str:
        """The checkpoint location associated with the progress tables."""
        return self.warehouse.checkpoint(f"{self.endpoint.name}_progress")

    def runs(self) -> Table:
        """Return the table of per-run progress from :func:`chain_progress` or :func:`offset_progress`."""
        return self.warehouse.table(f"streams/{self.endpoint.name}_progress/runs")

    def pages(self) -> Table:
        """Return the table of each request's latest response, without the payload."""
        return self.warehouse.table(f"streams/{self.endpoint.name}_progress/pages")

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        spark = responses.sparkSession
        batch_handler = replace(self, warehouse=Warehouse(spark, self.warehouse.path))
        with ScratchDir(spark) as scratch:
            batch_handler._update(responses, scratch)

    def _update(self, responses: DataFrame, scratch: ScratchDir) -> None:
        pages, paging = self.pages(), self.endpoint.paging
        attempts = [summarise_responses(responses, self.endpoint)]
        if pages.exists():
            attempts.append(
                filter_by_keys(pages.read(), responses, RUN_KEYS).drop("request_key")
            )
        index = PageIndex.of(get_latest_attempts(union_all(attempts)), scratch)
        compute_progress = (
            offset_progress if isinstance(paging, OffsetPaging) else chain_progress
        )
        run_concurrently(
            self.warehouse.spark,
            [
                lambda: pages.upsert(index.pages.drop("mark"), REQUEST_KEYS),
                lambda: self.runs().upsert(
                    compute_progress(index, paging, scratch), RUN_KEYS
                ),
            ],
        )


def chain_progress(
    index: PageIndex, paging: ChainPaging, scratch: ScratchDir
) -> DataFrame:
    """Return each run's ``state`` and the number of ``pages`` and ``records`` reachable via its links.

    A run is ``waiting`` if the chain leads to a request that has not landed (``awaited_request``),
    ``failed`` if it hits an invalid page or a cycle, and ``complete`` otherwise.
    """
    scan = scan_chain(index, paging, scratch)
    counts_df = aggregate(
        scan.visits,
        RUN_KEYS,
        pages="count_if(record_count > 0)",
        records="sum(record_count)",
    )
    return select(
        scan.runs.join(counts_df, list(RUN_KEYS)),
        *RUN_KEYS,
        "pages",
        "records",
        state="""CASE
            WHEN is_waiting THEN 'waiting'
            WHEN fault IS NOT NULL THEN 'failed'
            ELSE 'complete'
        END""",
        awaited_request="IF(is_waiting, last_request, NULL)",
    )


def offset_progress(
    index: PageIndex, paging: OffsetPaging, scratch: ScratchDir
) -> DataFrame:
    """Return each run's ``filled_pages`` count, ``high_water`` mark and ``safe_offset`` to resume from.

    Every record before the safe offset has landed. That offset falls in the first incomplete page,
    found by checking the starting page and each page that follows a full one.
    """
    page_size = paging.page_size
    start_offset = paging.start_offset
    pages = select(
        index.pages,
        *RUN_KEYS,
        "request",
        records="IF(state = 'filled', record_count, 0)",
    )
    next_offset = f"IF(records >= {page_size}, try_add(request, {page_size}), NULL)"
    offsets = aggregate(
        select(
            pages,
            "*",
            offset=f"explode(array({start_offset}L, request, {next_offset}))",
        ),
        [*RUN_KEYS, "offset"],
        records="max(IF(offset = request, records, 0))",
    )
    is_gap = f"records < {page_size} AND offset >= {start_offset} AND {is_page_offset('offset', paging)}"
    return aggregate(
        offsets,
        RUN_KEYS,
        filled_pages="count_if(records > 0)",
        high_water="coalesce(max(try_add(offset, records)) FILTER (WHERE records > 0), 0)",
        safe_offset=f"min(try_add(offset, records)) FILTER (WHERE {is_gap})",
    )
