"""Per-endpoint load metadata stored in the warehouse: the run log and watermarks."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shredline.functions.sql_text import column_list, literal
from shredline.loading.reading import ARRIVAL_AGGREGATES, Backlog
from shredline.operators import watermarks
from shredline.operators.frames import RUN_KEYS, aggregate, attach, select, union_all
from shredline.plans import Endpoint
from shredline.sinks.table import IdempotencyToken, Table, TableVersion
from shredline.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class LoadMetadataStore:
    """Manages an endpoint's run log and its rows in the watermark table."""

    warehouse: Warehouse
    endpoint: Endpoint

    @property
    def log(self) -> Table:
        """The run log table: each run's latest outcome and its arrival statistics at that time."""
        return self.warehouse.run_log(self.endpoint)

    def due(self, backlog: Backlog) -> DataFrame:
        """Return the backlog's pending runs: those not yet logged, or with new responses since they were logged.

        An incremental run resumes where the previous one ended, so once a run is pending, all later
        runs of the same source are too. Purged responses do not make a run pending.
        """
        arrivals_df = backlog.arrivals()
        log_df = union_all([self.log.read(), arrivals_df.limit(0)])
        logged_stats_df = select(
            log_df, *RUN_KEYS, logged=f"struct({column_list(ARRIVAL_AGGREGATES)})"
        )
        pending_df = arrivals_df.join(logged_stats_df, list(RUN_KEYS), "left").where(
            """logged IS NULL
            OR response_count > logged.response_count
            OR last_response_id > logged.last_response_id
            OR requests_digest != logged.requests_digest AND response_count = logged.response_count"""
        )
        return (
            _filter_from_first_run(pending_df, arrivals_df)
            if self.endpoint.incremental
            else pending_df
        ).select(*RUN_KEYS)

    def runs_of(self, load_id: str) -> DataFrame:
        """Return the runs logged by a load, excluding any that a later load has reprocessed."""
        return self.log.read().where(f"load_id = {literal(load_id)}")

    def marks(self, before: DataFrame | None = None) -> DataFrame:
        """Return the committed watermark (``mark``) of each source that has one.

        If ``before`` is given, return the watermarks as they were before those runs. If the last
        load was interrupted between logging its runs and committing their watermarks, that commit
        is completed first.
        """
        table = self.warehouse.watermarks()
        with self.warehouse.watermark_lock:
            table.create(watermarks.WATERMARK_COLUMNS)
        self._commit_last_logged()
        committed_df = watermarks.get_committed_watermarks(
            table.read(), self.endpoint.name
        )
        if before is None or "mark_before" not in self.log.current().columns:
            return committed_df
        previous_df = aggregate(
            _filter_from_first_run(before, self.log.read()),
            ["source_name"],
            mark="min_by(mark_before, run_at)",
        )
        return committed_df.join(previous_df, "source_name", "anti").union(
            previous_df.where("mark IS NOT NULL")
        )

    def clear_marks(self) -> None:
        """Reset the watermarks so that every source starts from its first page."""
        if not self.marks().isEmpty():
            self._upsert(
                lambda current_df: watermarks.build_reset_watermarks(
                    current_df, self.endpoint.name
                )
            )

    def stage_marks(self, runs_df: DataFrame) -> None:
        """Stage the positions reached by the scanned runs. Loads do not resume from them until they are committed."""
        self._upsert(
            lambda current_df: watermarks.build_staged_watermarks(
                current_df, runs_df, self.endpoint.name
            )
        )

    def prepare_record(
        self, runs_df: DataFrame, load_id: str, replace_log: bool = False
    ) -> TableVersion:
        """Prepare an upsert of the runs' log entries without committing it."""
        base_version = (
            replace(self.log.current(), columns={}, files={})
            if replace_log
            else self.log.current()
        )
        entries_df = select(
            runs_df,
            "*",
            endpoint_name=literal(self.endpoint.name),
            load_id=literal(load_id),
        )
        return self.log.prepare_replace(base_version, entries_df, RUN_KEYS)

    def record(self, prepared_version: TableVersion, load_id: str) -> None:
        """Commit a published load's log entries, then its watermarks if the endpoint is incremental."""
        self.log.commit(
            prepared_version,
            (
                IdempotencyToken(self.endpoint.name, load_id)
                if self.endpoint.incremental
                else None
            ),
        )
        self._commit_last_logged()

    def _commit_last_logged(self) -> None:
        """Commit the last logged load's watermarks unless they are already committed.

        The run log and the watermark table each store the idempotency token of the last load
        committed to them.
        """
        endpoint_name = self.endpoint.name
        load_id = self.log.current().receipts.get(endpoint_name)
        if load_id and not self.warehouse.watermarks().holds(
            token := IdempotencyToken(endpoint_name, load_id)
        ):
            runs_df = select(
                self.log.read(), "*", is_new=f"load_id = {literal(load_id)}"
            )
            self._upsert(
                lambda current_df: watermarks.commit_positions(
                    current_df, runs_df, endpoint_name
                ),
                token,
            )

    def _upsert(
        self,
        build_updates: Callable[[DataFrame], DataFrame],
        token: IdempotencyToken | None = None,
    ) -> None:
        table = self.warehouse.watermarks()
        with self.warehouse.watermark_lock:
            table.replace(
                build_updates(table.read()), watermarks.WATERMARK_KEYS, receipt=token
            )


def _filter_from_first_run(reference_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Keep the runs that started at or after their source's earliest run in ``reference_df``."""
    start_times_df = aggregate(reference_df, ["source_name"], _start="min(run_at)")
    return attach(runs_df, start_times_df, ["source_name"]).where("run_at >= _start")
