"""Staging: write the validated, hashed rows of every run to new staging tables and audit them."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from shredline.loading.publishing import RUN_SPAN_AGGREGATES
from shredline.loading.reading import Backlog, ScanOutput, BacklogReader
from shredline.operators.audits import apply_audit_queries, assess_runs
from shredline.operators.frames import RUN_KEYS, aggregate, attach, select, union_all
from shredline.operators.resume import (
    carry_marks,
    likely_moves,
    possible_moves,
    resume_marks,
)
from shredline.operators.scans import PageIndex
from shredline.operators.shred import prepare_for_stage
from shredline.plans import Model
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir

OUTCOMES = ("ok", "read", "invalid", "grain", "audit")
# Runs with these outcomes were fully staged before being rejected, so their rows are retained for inspection.
RETAINED_OUTCOMES = ("grain", "audit")

_TRANSITION_KEYS = (*RUN_KEYS, "origin")
_MAX_BROADCAST_RUNS = 100_000


@dataclass(frozen=True)
class Stage:
    """The staging tables of a backlog, with the outcome of each run.

    Attributes:
        tables: The staged rows, by model name. Every row includes its run keys.
        runs: One row per run, with its ``outcome``, ``message`` and row counts.
        outcomes: The number of runs per outcome.
        span: The run count and the earliest and latest run start times.
        unit: The columns that identify a run.
    """

    tables: Mapping[str, DataFrame]
    runs: DataFrame
    outcomes: Mapping[str, int]
    span: Mapping[str, int]
    unit: tuple[str, ...] = RUN_KEYS

    @property
    def run_count(self) -> int:
        """The number of runs, including rejected ones."""
        return self.span["count"]

    @property
    def accepted_runs(self) -> DataFrame:
        """The runs that may be published."""
        return self.runs.where("outcome = 'ok'").select(*self.unit)

    def accepted(self, model: Model) -> DataFrame:
        """Return a model's rows from the accepted runs."""
        rejected_runs_df = self._runs_with(
            tuple(outcome for outcome in OUTCOMES if outcome != "ok")
        )
        return attach(self.tables[model.name], rejected_runs_df, self.unit, "anti")

    def kept(self, model: Model) -> DataFrame:
        """Return a model's rows from the runs that failed a grain check or audit query."""
        return attach(
            self.tables[model.name],
            self._runs_with(RETAINED_OUTCOMES),
            self.unit,
            "semi",
        )

    def _runs_with(self, outcomes: tuple[str, ...]) -> DataFrame:
        """Return the runs with the given outcomes, with a broadcast hint if there are few enough.

        Spark cannot estimate the filter's selectivity and would otherwise shuffle an entire staging table in the join.
        """
        runs = self.runs.where(f"outcome IN {outcomes}").select(*self.unit)
        should_broadcast = (
            sum(self.outcomes[outcome] for outcome in outcomes) <= _MAX_BROADCAST_RUNS
        )
        return runs.hint("broadcast") if should_broadcast else runs


def stage_delivery(delivery: ScanOutput, scratch: ScratchDir) -> Stage:
    """Write a new staging table for each model, then audit the runs against the staged data."""

    def write_staging_table(model: Model) -> DataFrame:
        return scratch.save(
            prepare_for_stage(delivery.rows(model), model), model.stage_name
        )

    endpoint = delivery.endpoint
    run_keys = delivery.unit
    staged_dfs = run_concurrently(
        scratch.spark,
        [partial(write_staging_table, model) for model in endpoint.models],
    )
    tables = {model.name: df for model, df in zip(endpoint.models, staged_dfs)}
    assessed_df = assess_runs(delivery.runs, tables, endpoint, run_keys)
    runs = apply_audit_queries(
        assessed_df, tables, endpoint, scratch, run_keys, delivery.published
    )
    return _build_stage_with_counts(tables, runs, scratch, run_keys)


def stage_backlog(backlog: Backlog, scratch: ScratchDir) -> Stage:
    """Stage every run from its first page."""
    with BacklogReader(backlog, scratch) as reader:
        return stage_delivery(reader.deliver(), scratch)


def stage_from_watermarks(
    backlog: Backlog, stored_watermarks_df: DataFrame, scratch: ScratchDir
) -> Stage:
    """Stage each run incrementally from the watermark of its source's last accepted run.

    The returned stage's runs also have ``mark_before`` and ``mark_after`` columns.
    """
    with BacklogReader(backlog, scratch) as reader:
        if predecessor_index := _index_predecessor_runs(reader.index, scratch):
            stage = _stage_successive_runs(
                reader, predecessor_index, stored_watermarks_df, scratch
            )
        else:
            stage = stage_delivery(reader.deliver(stored_watermarks_df), scratch)
    transitions_df = select(
        stage.runs, "*", moved_to="IF(outcome = 'ok', high_water, NULL)"
    )
    runs = select(
        carry_marks(transitions_df, stored_watermarks_df, scratch, stage.run_count),
        *stage.runs.columns,
        mark_before="mark",
        mark_after="coalesce(moved_to, mark)",
    )
    return replace(stage, runs=scratch.save(runs))


def _build_stage_with_counts(
    tables: Mapping[str, DataFrame],
    runs: DataFrame,
    scratch: ScratchDir,
    run_keys: tuple[str, ...],
) -> Stage:
    count_exprs = {outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES}
    runs, metrics = scratch.save_measured(runs, **count_exprs, **RUN_SPAN_AGGREGATES)
    outcomes, span = (
        {name: metrics[name] for name in names}
        for names in (OUTCOMES, RUN_SPAN_AGGREGATES)
    )
    return Stage(tables, runs, outcomes, span, run_keys)


def _index_predecessor_runs(index: PageIndex, scratch: ScratchDir) -> PageIndex | None:
    """Index the pages of runs whose watermark a later run of the same source depends on, if any."""
    if not index.has_later_runs:
        return None
    latest_runs_df = aggregate(index.pages, ["source_name"], run_at="max(run_at)")
    pages_df, page_count = scratch.save_counted(
        attach(index.pages, latest_runs_df, RUN_KEYS, "anti")
    )
    return replace(index, pages=pages_df, size=page_count) if page_count else None


def _stage_successive_runs(
    reader: BacklogReader,
    predecessor_index: PageIndex,
    stored_watermarks_df: DataFrame,
    scratch: ScratchDir,
) -> Stage:
    """Predict each run's starting watermark and stage the run from it.

    The prediction accounts for invalid rows and duplicate keys, but audit queries can only run after staging.
    If one rejects a run that was expected to advance its watermark, only that source is restaged.
    """
    endpoint = reader.backlog.endpoint
    transitions_df = possible_moves(
        reader.with_documents(predecessor_index.pages),
        predecessor_index,
        endpoint,
        scratch,
    )
    watermarks_df = resume_marks(
        transitions_df, reader.index, stored_watermarks_df, endpoint, scratch
    )
    stage = stage_delivery(reader.deliver(watermarks_df), scratch)
    expected_df = watermarks_df.where("moved_to IS NOT NULL")
    rejected_df = expected_df.join(
        stage.runs.where("outcome = 'audit'"), list(RUN_KEYS), "semi"
    )
    if not stage.outcomes["audit"] or rejected_df.isEmpty():
        return stage

    affected_sources_df = scratch.save(rejected_df.select("source_name").distinct())
    keep_affected, exclude_affected = (
        partial(attach, details=affected_sources_df, on=["source_name"], how=how)
        for how in ("semi", "anti")
    )
    index = replace(reader.index, pages=scratch.save(keep_affected(reader.index.pages)))
    transitions_df = scratch.save(
        attach(keep_affected(transitions_df), rejected_df, _TRANSITION_KEYS, "anti")
    )
    watermarks_df = _resolve_audited_watermarks(
        reader,
        index,
        transitions_df,
        keep_affected(watermarks_df),
        stored_watermarks_df,
    )
    restaged = stage_delivery(reader.deliver(watermarks_df, index), scratch)
    tables = {
        name: union_all([exclude_affected(df), restaged.tables[name]])
        for name, df in stage.tables.items()
    }
    return _build_stage_with_counts(
        tables,
        union_all([exclude_affected(stage.runs), restaged.runs]),
        scratch,
        RUN_KEYS,
    )


def _resolve_audited_watermarks(
    reader: BacklogReader,
    index: PageIndex,
    transitions_df: DataFrame,
    watermarks_df: DataFrame,
    stored_watermarks_df: DataFrame,
) -> DataFrame:
    """Recompute the last staged ``watermarks_df`` until it depends only on audited transitions.

    Each rejection changes the starting watermarks of the source's later runs. Instead of testing one sequence at a
    time, each iteration audits the most likely transitions of all runs together, doubling the number of candidates.
    """
    endpoint = reader.backlog.endpoint
    scratch = reader.scratch
    initial_origins_df = aggregate(
        watermarks_df, ["source_name"], origin="min_by(origin, run_at)"
    )
    audited_df = applied_df = watermarks_df.where("moved_to IS NOT NULL").select(
        *_TRANSITION_KEYS
    )
    for exponent in count(2):
        candidates_df = union_all(
            [likely_moves(transitions_df, initial_origins_df, 2**exponent), applied_df]
        ).distinct()
        trials_df = select(
            attach(candidates_df, audited_df, _TRANSITION_KEYS, "anti"),
            "*",
            etl_trial="to_json(array(source_name, origin))",
        )
        trials_df, trial_count = scratch.save_counted(trials_df)
        if trial_count:
            rejected_df = stage_delivery(
                reader.deliver_trials(trials_df), scratch
            ).runs.where("outcome != 'ok'")
            transitions_df = scratch.save(
                attach(
                    transitions_df,
                    trials_df.join(rejected_df, [*RUN_KEYS, "etl_trial"], "semi"),
                    _TRANSITION_KEYS,
                    "anti",
                )
            )
        watermarks_df = resume_marks(
            transitions_df, index, stored_watermarks_df, endpoint, scratch
        )
        audited_df = union_all([audited_df, trials_df])
        applied_df = watermarks_df.where("moved_to IS NOT NULL").select(
            *_TRANSITION_KEYS
        )
        if attach(applied_df, audited_df, _TRANSITION_KEYS, "anti").isEmpty():
            return watermarks_df
