"""Entry points for loading all sources, one source or one endpoint, with failures isolated per endpoint."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shredline.errors import SettingError
from shredline.functions.sql_text import timestamp_literal
from shredline.loading.load import Load, LoadReport
from shredline.loading.reading import Backlog
from shredline.operators.frames import union_all
from shredline.plans.service import Registry, EndpointSelection
from shredline.session import run_concurrently
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Summary:
    """The result of loading several endpoints.

    Attributes:
        reports: Reports of the completed loads, regardless of their run outcomes.
        errors: Exceptions raised by the failed loads, by endpoint name.
    """

    reports: Sequence[LoadReport]
    errors: Mapping[str, Exception]

    @property
    def succeeded(self) -> int:
        """The number of runs that were published."""
        return sum(report.accepted for report in self.reports)

    @property
    def failed(self) -> int:
        """The number of runs that were rejected."""
        return sum(report.refused for report in self.reports)

    def run_log(self) -> DataFrame:
        """Return the run log entries of all completed loads."""
        return union_all(report.runs for report in self.reports)

    def raise_errors(self) -> None:
        """Raise an ``ExceptionGroup`` if any load failed."""
        if self.errors:
            raise ExceptionGroup(
                f"not loaded: {', '.join(self.errors)}", list(self.errors.values())
            )

    def __str__(self) -> str:
        error_suffix = f"; not loaded: {', '.join(self.errors)}" if self.errors else ""
        return f"{self.succeeded} runs succeeded, {self.failed} failed{error_suffix}"


def load_all(
    registry: Registry,
    zone: LandingZone,
    warehouse: Warehouse,
    *,
    until: datetime | None = None,
    reset: bool = False,
) -> Summary:
    """Load every source of every service. Services run concurrently; each loads its endpoints sequentially.

    Args:
        registry: The services to load.
        zone: The landing zone containing their responses.
        warehouse: The warehouse containing their tables.
        until: Defer runs that started at or after this time (UTC if timezone-naive) to a later load.
        reset: Rebuild the tables from all landed runs.
    """
    load_tasks = [
        partial(
            _load_sequentially,
            registry.select(service.name),
            zone,
            warehouse,
            until,
            reset,
        )
        for service in registry.services
    ]
    service_summaries = run_concurrently(zone.spark, load_tasks)
    summary = Summary(
        [
            report
            for service_summary in service_summaries
            for report in service_summary.reports
        ],
        {
            name: error
            for service_summary in service_summaries
            for name, error in service_summary.errors.items()
        },
    )
    log.info("all sources: %s", summary)
    return summary


def load_source(
    registry: Registry,
    zone: LandingZone,
    warehouse: Warehouse,
    source: str,
    endpoint: str | None = None,
    *,
    until: datetime | None = None,
    reset: bool = False,
) -> Summary:
    """Load one account or all accounts of one service, optionally limited to one endpoint.

    See :func:`load_all` for the other arguments.

    Raises:
        UnknownNameError: If the source or endpoint does not exist. The error lists the valid names.
        SettingError: If a reset would drop the rows of other accounts or endpoints.
    """
    selection = registry.select(source, endpoint)
    if reset and selection.shares_tables:
        raise SettingError(
            f"others load into the same tables; reset {selection.service.name} instead"
        )
    summary = _load_sequentially(selection, zone, warehouse, until, reset)
    log.info("%s: %s", source, summary)
    return summary


def _load_sequentially(
    selection: EndpointSelection,
    zone: LandingZone,
    warehouse: Warehouse,
    until: datetime | None,
    reset: bool,
) -> Summary:
    """Load endpoints in order, isolating failures. A shared table is reset only by the first endpoint to load it."""
    reports, errors, loaded_tables = [], {}, set()
    for endpoint in selection.endpoints:
        table_names = {model.name for model in endpoint.models}
        try:
            backlog = Backlog.landed_in(zone, endpoint, warehouse).where(
                selection.condition
            )
            if until:
                backlog = backlog.where(f"run_at < {timestamp_literal(until)}")
            load = Load.begin(warehouse, backlog, reset)
            load.publish(keep_rows_of=loaded_tables)
            reports.append(load.finish())
            loaded_tables |= table_names
        except Exception as error:
            log.exception("%s: the load stopped", endpoint.name)
            errors[endpoint.name] = error
    return Summary(reports, errors)
