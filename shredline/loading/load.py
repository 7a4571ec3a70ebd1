"""Load one endpoint, from landed responses to published tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from shredline.functions.sql_text import literal
from shredline.loading.bookkeeping import LoadMetadataStore
from shredline.loading.publishing import Publication, ensure_target_schema
from shredline.loading.reading import Backlog
from shredline.loading.staging import (
    RETAINED_OUTCOMES,
    Stage,
    stage_backlog,
    stage_from_watermarks,
)
from shredline.operators.evolution import target_columns
from shredline.operators.frames import RUN_KEYS, create_empty_df, select
from shredline.plans import Endpoint, Model
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir, unique_name
from shredline.sinks.table import TableVersion
from shredline.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Results of a completed load.

    Attributes:
        endpoint: The endpoint that was loaded.
        outcomes: The number of runs per outcome.
        runs: The rows that the load added to the run log.
    """

    endpoint: Endpoint
    outcomes: Mapping[str, int]
    runs: DataFrame

    @property
    def accepted(self) -> int:
        """The number of runs that were published."""
        return self.outcomes["ok"]

    @property
    def refused(self) -> int:
        """The number of runs that were rejected."""
        return sum(self.outcomes.values()) - self.accepted


def load_backlog(
    warehouse: Warehouse, backlog: Backlog, reset: bool = False
) -> LoadReport:
    """Publish the accepted runs of a backlog that are new, or have new responses since they were loaded.

    The resulting tables are the same whether the responses are loaded at once or across several loads.
    With ``reset``, the endpoint's tables, run log and watermarks are all rebuilt from the backlog,
    as if nothing had been loaded before.
    """
    load = Load.begin(warehouse, backlog, reset)
    load.publish()
    return load.finish()


@dataclass(frozen=True)
class Load:
    """A load that runs in three steps: :meth:`begin`, :meth:`publish` and :meth:`finish`.

    A load can be interrupted at any point and restarted from warehouse state alone. Runs are
    logged and watermarks committed only when it finishes, so the next load reprocesses the same
    runs and replaces anything they already published. An interrupted load leaves its staging
    tables behind.
    """

    warehouse: Warehouse
    endpoint: Endpoint
    stage: Stage
    arrivals: DataFrame
    scratch: ScratchDir
    load_id: str
    reset: bool

    @classmethod
    def begin(cls, warehouse: Warehouse, backlog: Backlog, reset: bool = False) -> Load:
        """Prepare the target tables, stage and audit the runs, and stage their watermarks."""
        endpoint, pending_df = backlog.endpoint, None
        metadata_store = LoadMetadataStore(warehouse, endpoint)
        scratch = ScratchDir(warehouse.spark, f"stage-{endpoint.name}")
        if not reset:
            for model in endpoint.models:
                ensure_target_schema(warehouse.target(model), model)
            if metadata_store.log.exists():
                pending_df = scratch.save(metadata_store.due(backlog))
                backlog = backlog.only(pending_df)
        elif endpoint.incremental:
            metadata_store.clear_marks()
        backlog = replace(
            backlog, published=get_audit_reference_tables(warehouse, endpoint, reset)
        )
        log.info("%s: staging in %s", endpoint.name, scratch.path)

        def stage_runs() -> Stage:
            if not endpoint.incremental:
                return stage_backlog(backlog, scratch)
            incremental_stage = stage_from_watermarks(
                backlog, metadata_store.marks(before=pending_df), scratch
            )
            metadata_store.stage_marks(incremental_stage.runs)
            return incremental_stage

        stage, arrivals_df = run_concurrently(
            warehouse.spark, [stage_runs, lambda: scratch.save(backlog.arrivals())]
        )
        return cls(
            warehouse, endpoint, stage, arrivals_df, scratch, unique_name("load"), reset
        )

    def publish(
        self, models: Sequence[Model] | None = None, keep_rows_of: Collection[str] = ()
    ) -> None:
        """Merge the accepted runs into the target tables of the given models (all models by default).

        The merges are prepared concurrently and then committed sequentially, parents first.
        ``keep_rows_of`` lists the models whose tables must not be truncated by a reset.
        """
        models = self.endpoint.models if models is None else models

        def prepare_merge(model: Model) -> TableVersion:
            stage = self.stage
            reset = self.reset and model.name not in keep_rows_of
            publication = Publication(
                self.warehouse,
                self.endpoint,
                model,
                stage.runs,
                stage.span,
                self.scratch,
            )
            return publication.prepare(stage.accepted(model), reset)

        versions = run_concurrently(
            self.warehouse.spark, [partial(prepare_merge, model) for model in models]
        )
        for model, version in zip(models, versions):
            self.warehouse.target(model).commit(version)
        self.warehouse.refresh_views()

    def finish(self) -> LoadReport:
        """Retain the staged rows of rejected runs, log all runs, commit watermarks and drop the staging tables."""
        metadata_store = LoadMetadataStore(self.warehouse, self.endpoint)
        runs_df = self.stage.runs.join(self.arrivals, list(RUN_KEYS), "left")
        write_log = partial(
            metadata_store.prepare_record, runs_df, self.load_id, replace_log=self.reset
        )
        retain_tasks = [
            partial(self._keep_refused, model) for model in self.endpoint.models
        ]
        metadata_store.record(
            run_concurrently(self.warehouse.spark, [write_log, *retain_tasks])[0],
            self.load_id,
        )
        self.scratch.discard()
        report = LoadReport(
            self.endpoint, self.stage.outcomes, metadata_store.runs_of(self.load_id)
        )
        log.info(
            "%s: %d runs published, %d refused",
            self.endpoint.name,
            report.accepted,
            report.refused,
        )
        return report

    def _keep_refused(self, model: Model) -> None:
        """Retain the staged rows of rejected runs, replacing earlier attempts so each run is stored at most once."""
        table = self.warehouse.kept_stage(model)
        endpoint_column = {"etl_endpoint": literal(self.endpoint.name)}
        retained_df = self.stage.kept(model).drop("etl_errors", "etl_request")
        output_df = select(
            retained_df, "*", etl_load_id=literal(self.load_id), **endpoint_column
        )
        if table.current().files or any(
            self.stage.outcomes[outcome] for outcome in RETAINED_OUTCOMES
        ):
            table.replace(
                output_df,
                [*RUN_KEYS, *endpoint_column],
                replaced=select(self.stage.runs, *RUN_KEYS, **endpoint_column),
            )
        else:
            table.create(dict(output_df.dtypes))


def get_audit_reference_tables(
    warehouse: Warehouse, endpoint: Endpoint, reset: bool = False
) -> dict[str, DataFrame]:
    """Return the production tables referenced by an endpoint's audit queries.

    With ``reset``, the endpoint's own tables are returned as empty DataFrames.
    """
    if not (
        audit_sql := " ".join(model.audit for model in endpoint.models if model.audit)
    ):
        return {}
    empty_tables = {
        model.name: create_empty_df(warehouse.spark, target_columns(model))
        for model in endpoint.models
    }
    published_tables = warehouse.published(audit_sql)
    return published_tables | empty_tables if reset else empty_tables | published_tables
