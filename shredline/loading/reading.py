"""Reading a backlog: parse its responses once, scan its runs, and return their pages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame

from shredline.errors import DeclarationError
from shredline.functions.sql_text import literal
from shredline.operators.answers import REQUEST_KEYS, parse_latest_responses
from shredline.operators.frames import (
    RUN_KEYS,
    aggregate,
    attach,
    select,
    union_all,
    filter_to_range,
)
from shredline.operators.scans import (
    PageIndex,
    lookup_requests,
    lookup_responses,
    scan_lookups,
    scan_pages,
)
from shredline.operators.shred import shred
from shredline.plans import Endpoint, LookupPaging, Model
from shredline.sinks.folders import ScratchDir
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone

# Per-run input statistics, stored in the run log to detect late-arriving data.
ARRIVAL_AGGREGATES = {
    "response_count": "count(response_id)",
    "last_response_id": "max(response_id)",
    "requests_digest": "coalesce(bit_xor(request_digest), 0)",
}


@dataclass(frozen=True)
class Backlog:
    """The landed runs of one endpoint, across any number of sources.

    Attributes:
        endpoint: The endpoint that was fetched.
        responses: The HTTP attempts in the landing zone.
        requests: For a lookup endpoint, the requests expected in each run.
        published: The production tables that the endpoint's audit queries read, by name.
    """

    endpoint: Endpoint
    responses: DataFrame
    requests: DataFrame | None = None
    published: Mapping[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.endpoint.incremental and not self.endpoint.is_paged:
            raise DeclarationError(
                f"endpoint {self.endpoint.name} has no position to resume from"
            )
        if isinstance(self.endpoint.paging, LookupPaging) and self.requests is None:
            raise DeclarationError(
                f"a backlog of lookup endpoint {self.endpoint.name} needs its requests"
            )

    @classmethod
    def landed_in(
        cls, zone: LandingZone, endpoint: Endpoint, warehouse: Warehouse | None = None
    ) -> Backlog:
        """Read all runs of an endpoint from a landing zone. A lookup query may reference warehouse tables."""
        responses_df = zone.responses(endpoint)
        paging = endpoint.paging
        if not isinstance(paging, LookupPaging):
            return cls(endpoint, responses_df)
        tables = zone.inputs(
            endpoint, warehouse.published(paging.query) if warehouse else {}
        )
        requests_df = lookup_requests(
            paging, tables, responses_df.select(*RUN_KEYS).distinct()
        )
        return cls(endpoint, lookup_responses(responses_df, paging), requests_df)

    def where(self, condition: str) -> Backlog:
        """Filter runs by a SQL condition on ``source_name`` and ``run_at``."""
        return self._narrowed(lambda df: df.where(condition))

    def only(self, runs_df: DataFrame) -> Backlog:
        """Filter to the given runs. Files of older runs are pruned, so a load avoids reading every landed body."""
        return self._narrowed(
            lambda df: attach(
                filter_to_range(df, runs_df, "run_at"), runs_df, RUN_KEYS, "semi"
            )
        )

    def arrivals(self) -> DataFrame:
        """Compute :data:`ARRIVAL_AGGREGATES` for each run without reading response bodies."""
        landed_df = select(
            self.responses, *RUN_KEYS, "response_id", request_digest="bigint(NULL)"
        )
        if self.requests is None:
            return aggregate(landed_df.distinct(), RUN_KEYS, **ARRIVAL_AGGREGATES)
        combined_df = union_all(
            [
                landed_df,
                select(self.requests, *RUN_KEYS, request_digest="xxhash64(request)"),
            ]
        )
        runs_df = aggregate(
            combined_df.distinct(),
            RUN_KEYS,
            **ARRIVAL_AGGREGATES,
            _is_asked="count(request_digest) > 0",
        )
        return runs_df.where("_is_asked").drop("_is_asked")

    def _narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Backlog:
        requests_df = None if self.requests is None else filter_fn(self.requests)
        return replace(self, responses=filter_fn(self.responses), requests=requests_df)


@dataclass(frozen=True)
class ScanOutput:
    """The result of scanning a backlog.

    Attributes:
        endpoint: The endpoint that was scanned.
        runs: Every run, with the ``fault`` and ``high_water`` of its scan.
        pages: The parsed pages of the runs without a fault.
        unit: The columns that identify a run.
        published: The production tables that the endpoint's audit queries read, by name.
    """

    endpoint: Endpoint
    runs: DataFrame
    pages: DataFrame
    unit: tuple[str, ...] = RUN_KEYS
    published: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of_single_pages(
        cls,
        endpoint: Endpoint,
        pages_df: DataFrame,
        run_keys: tuple[str, ...] = RUN_KEYS,
    ) -> ScanOutput:
        """Build an output in which each parsed page is a complete run, identified by ``run_keys``."""
        runs_df = select(
            pages_df,
            *run_keys,
            fault="'the response is unreadable: ' || fault",
            high_water=literal(None),
        )
        return cls(
            endpoint, runs_df, select(pages_df, "*", first_position="0"), run_keys
        )

    @property
    def complete_runs(self) -> DataFrame:
        """The runs whose scan succeeded."""
        return self.runs.where("fault IS NULL").select(*RUN_KEYS)

    def rows(self, model: Model) -> DataFrame:
        """Return the model's valid and invalid rows, each with the ``etl_request`` of its page."""
        pages_df = select(
            self.pages, "*", etl_request="request", _first="first_position"
        )
        extra_keys = [
            name for name in self.unit if name not in (*RUN_KEYS, "response_id")
        ]
        rows_df = shred(
            pages_df, self.endpoint, model, keep=["etl_request", "_first", *extra_keys]
        )
        return rows_df.where("etl_position >= _first").drop("_first")


class BacklogReader:
    """Context manager that caches a backlog's parsed responses for reuse by the scan and every model."""

    def __init__(self, backlog: Backlog, scratch: ScratchDir) -> None:
        self.backlog = backlog
        self.scratch = scratch
        self.pages = parse_latest_responses(
            backlog.responses.drop("landed_at"), backlog.endpoint
        )

    def __enter__(self) -> BacklogReader:
        self.pages.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.pages.unpersist()

    @cached_property
    def index(self) -> PageIndex:
        """Page metadata, without the parsed documents."""
        return PageIndex.of(self.pages, self.scratch)

    def deliver(
        self, watermarks_df: DataFrame | None = None, index: PageIndex | None = None
    ) -> ScanOutput:
        """Scan all runs, or only those in ``index``, each from its ``mark`` if set or else its first page."""
        endpoint = self.backlog.endpoint
        published = self.backlog.published
        if not endpoint.is_paged:
            return replace(
                ScanOutput.of_single_pages(endpoint, self.pages), published=published
            )
        index = index or self.index
        if isinstance(endpoint.paging, LookupPaging):
            scan = scan_lookups(index, self.backlog.requests, self.scratch)
        else:
            scan = scan_pages(
                index if watermarks_df is None else index.resuming_from(watermarks_df),
                endpoint.paging,
                self.scratch,
            )
        return ScanOutput(
            endpoint, scan.runs, self.with_documents(scan.pages), RUN_KEYS, published
        )

    def deliver_trials(self, trials_df: DataFrame) -> ScanOutput:
        """Scan runs from several watermarks at once. ``etl_trial`` distinguishes each ``origin`` of a run."""
        trial_watermarks_df = select(trials_df, *RUN_KEYS, "etl_trial", mark="origin")
        pages_df = attach(
            self.index.pages.drop("mark"), trial_watermarks_df, RUN_KEYS
        ).drop("source_name")
        trial_index = replace(
            self.index, pages=pages_df.withColumnRenamed("etl_trial", "source_name")
        )
        scan = scan_pages(trial_index, self.backlog.endpoint.paging, self.scratch)
        runs_df, pages_df = (
            attach(
                df.withColumnRenamed("source_name", "etl_trial"),
                trial_watermarks_df.drop("mark"),
                ["run_at", "etl_trial"],
            )
            for df in (scan.runs, scan.pages)
        )
        run_keys = (*RUN_KEYS, "etl_trial")
        return ScanOutput(
            self.backlog.endpoint,
            runs_df,
            self.with_documents(pages_df),
            run_keys,
            self.backlog.published,
        )

    def with_documents(self, pages_df: DataFrame) -> DataFrame:
        """Join parsed documents to indexed pages. The cache is partitioned by request, so it is not shuffled."""
        return self.pages.select(*REQUEST_KEYS, "document").join(
            pages_df, list(REQUEST_KEYS)
        )
