"""Streaming loaders that treat each response as a separate load, validated and audited on arrival."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from shredline.loading.load import get_audit_reference_tables
from shredline.loading.reading import ScanOutput
from shredline.loading.staging import Stage, stage_delivery
from shredline.operators.answers import parse_pages
from shredline.operators.frames import (
    RUN_KEYS,
    cached,
    filter_by_keys,
    get_latest_records,
    select,
    union_all,
)
from shredline.plans import Endpoint, Model
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir
from shredline.sinks.table import IdempotencyToken, Table
from shredline.sinks.warehouse import Warehouse

# Identifies a load, and orders loads by run and then by attempt.
LOAD_KEYS = (*RUN_KEYS, "response_id")


@dataclass(frozen=True)
class StreamingLoader(ABC):
    """A ``foreachBatch`` handler that publishes each accepted response exactly once.

    A response is rejected if it is unreadable, has an invalid row or a duplicate key, or fails an
    audit query. It is then logged and quarantined with its body, and the stream continues.

    The log is written last, and logged responses are never reloaded. Each table records its last
    committed batch, so a batch replayed after a crash skips the tables that already committed it.
    """

    warehouse: Warehouse
    endpoint: Endpoint

    @property
    def checkpoint(self) -> str:
        """The checkpoint location associated with this loader's tables."""
        return self.warehouse.checkpoint(self._name)

    def table(self, model: Model) -> Table:
        """Return the target table for a model."""
        return self.warehouse.table(f"streams/{self._name}/tables/{model.name}")

    def log(self) -> Table:
        """Return the log table with the ``outcome``, ``message`` and ``rows_published`` of every load."""
        return self.warehouse.table(f"streams/{self._name}/log")

    def refused(self) -> Table:
        """Return the quarantine table of rejected responses, with their bodies and outcomes."""
        return self.warehouse.quarantine(self._name)

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        spark = responses.sparkSession
        stream_id = (
            spark.sparkContext.getLocalProperty("sql.streaming.queryId") or self._name
        )
        batch_loader = replace(self, warehouse=Warehouse(spark, self.warehouse.path))
        with ScratchDir(spark) as scratch:
            batch_loader._load(
                responses, IdempotencyToken(stream_id, str(batch_id)), scratch
            )

    @property
    @abstractmethod
    def _name(self) -> str:
        """The unique name used to namespace this stream's directories."""

    @abstractmethod
    def _publish(
        self, table: Table, df: DataFrame, model: Model, token: IdempotencyToken
    ) -> None:
        """Write the rows of a batch's accepted loads."""

    def _load(
        self, responses: DataFrame, token: IdempotencyToken, scratch: ScratchDir
    ) -> None:
        log = self.log()
        if log.holds(token):
            return
        new_df = get_latest_records(responses, ["response_id"], ["response_id"])
        if log.exists():
            new_df = new_df.join(
                filter_by_keys(log.read(), responses, ["response_id"]),
                "response_id",
                "anti",
            )
        with cached(parse_pages(new_df, self.endpoint)) as pages:
            scan_output = ScanOutput.of_single_pages(self.endpoint, pages, LOAD_KEYS)
            stage = stage_delivery(
                replace(
                    scan_output,
                    published=get_audit_reference_tables(self.warehouse, self.endpoint),
                ),
                scratch,
            )
            self._write(stage, pages.select(*responses.columns), token)
        log.append(stage.runs.drop("high_water"), token)

    def _write(
        self, stage: Stage, responses: DataFrame, token: IdempotencyToken
    ) -> None:
        writes = []
        for model in self.endpoint.models:
            if not (table := self.table(model)).holds(token):
                accepted_df = stage.accepted(model).select(
                    *model.columns, "etl_row_hash", *LOAD_KEYS
                )
                writes.append(partial(self._publish, table, accepted_df, model, token))
        if not (quarantine_table := self.refused()).holds(token):
            rejected_df = stage.runs.where("outcome != 'ok'").select(
                *LOAD_KEYS, "outcome", "message"
            )
            writes.append(
                partial(
                    quarantine_table.append,
                    responses.join(rejected_df, list(LOAD_KEYS)),
                    token,
                )
            )
        run_concurrently(self.warehouse.spark, writes)


class UpsertingLoads(StreamingLoader):
    """Upserts the latest row for each key, ordering loads by run rather than by arrival.

    A late response therefore never overwrites a newer one. Each row carries its load's ``run_at``,
    ``source_name`` and ``response_id``, plus ``etl_first_run_at`` and ``etl_loads``: the
    earliest run and the number of loads that contained its key.
    """

    @property
    def _name(self) -> str:
        return f"{self.endpoint.name}_latest"

    def _publish(
        self, table: Table, df: DataFrame, model: Model, token: IdempotencyToken
    ) -> None:
        versions = [select(df, "*", etl_first_run_at="run_at", etl_loads="1L")]
        if table.exists():
            versions.append(filter_by_keys(table.read(), df, model.keys))
        latest_df = get_latest_records(
            union_all(versions),
            model.keys,
            LOAD_KEYS,
            etl_first_run_at="min(etl_first_run_at)",
            etl_loads="sum(etl_loads)",
        )
        table.upsert(latest_df, model.keys, token)


class AppendingLoads(StreamingLoader):
    """Appends the rows of every load, each tagged with its run and ``response_id``."""

    @property
    def _name(self) -> str:
        return f"{self.endpoint.name}_history"

    def _publish(
        self, table: Table, df: DataFrame, model: Model, token: IdempotencyToken
    ) -> None:
        table.append(df, token)
