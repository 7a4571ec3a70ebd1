"""Input and result types shared by all scans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shredline.functions.sql_text import literal
from shredline.operators.answers import REQUEST_KEYS
from shredline.operators.frames import RUN_KEYS, attach, select
from shredline.sinks.folders import ScratchDir

PAGE = (*REQUEST_KEYS, "request", "response_id", "record_count")


@dataclass(frozen=True)
class PageIndex:
    """Materialized pagination metadata for each response.

    Attributes:
        pages: One row per request, with its ``state``, ``fault``, ``record_count`` and ``link``,
            and the watermark (``mark``) its run resumes from.
        size: Number of pages, an upper bound on the size of any group of pages.
        has_later_runs: Whether the pages span more than one ``run_at``.
    """

    pages: DataFrame
    size: int
    has_later_runs: bool

    @classmethod
    def of(
        cls, responses: DataFrame, scratch: ScratchDir, keep: Sequence[str] = ()
    ) -> PageIndex:
        """Index parsed responses, retaining the extra columns in ``keep``. Every run starts from its first page."""
        pages, metrics = scratch.save_measured(
            responses.select(*PAGE, "state", "fault", "link", *keep),
            size="count(*)",
            has_later_runs="NOT min(run_at) <=> max(run_at)",
        )
        return cls(select(pages, "*", mark=literal(None)), **metrics)

    def resuming_from(self, watermarks: DataFrame) -> PageIndex:
        """Return a copy with ``mark`` set per source, or per run if ``watermarks`` has ``run_at``."""
        join_keys = [name for name in RUN_KEYS if name in watermarks.columns]
        pages_with_watermarks = attach(
            self.pages.drop("mark"),
            watermarks.select(*join_keys, "mark"),
            join_keys,
            "left",
        )
        return replace(self, pages=pages_with_watermarks)


@dataclass(frozen=True)
class Scan:
    """The result of scanning every run.

    Attributes:
        runs: One row per run, with its failure reason (``fault``) and the position it reached
            (``high_water``). Each is null when not applicable.
        pages: The pages selected from successful runs. Records before ``first_position`` were
            already read by an earlier run.
    """

    runs: DataFrame
    pages: DataFrame
