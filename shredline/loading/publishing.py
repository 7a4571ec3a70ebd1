"""Publishing: evolve a production table's schema to match its model, and merge staged rows into it."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from shredline.functions.sql_text import column_list, literal, quoted
from shredline.operators.evolution import ETL_COLUMNS, evolve_columns, target_columns
from shredline.operators.frames import (
    RUN_KEYS,
    attach,
    filter_by_keys,
    get_latest_records,
    select,
    union_all,
    filter_to_range,
)
from shredline.operators.merge import classify_changes, net_changes
from shredline.plans import Endpoint, Model
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir
from shredline.sinks.table import IdempotencyToken, Table, TableVersion
from shredline.sinks.warehouse import Warehouse

# Aggregates for the number of runs in a load and their earliest and latest start times.
RUN_SPAN_AGGREGATES = {
    "count": "count(*)",
    "first": "min(unix_micros(run_at))",
    "last": "max(unix_micros(run_at))",
}

_LINEAGE_COLUMNS = (*RUN_KEYS, "etl_endpoint")
_REVISION_COLUMNS = ("etl_revision", "etl_row_hash")
_LATEST_RUN = "latest run"


def ensure_target_schema(table: Table, model: Model) -> None:
    """Create a model's table or add its missing columns, without rewriting data files."""
    table.create(target_columns(model))
    current = table.current()
    columns = evolve_columns(
        current.columns, model, lambda: not table.read(current).isEmpty()
    )
    if columns != current.columns:
        table.commit(current.followed_by(columns=columns))


def classify_against_version(
    table: Table,
    base_version: TableVersion,
    source_df: DataFrame,
    model: Model,
    scratch: ScratchDir,
    run_count: int,
) -> DataFrame:
    """Classify each row from the accepted runs by the change it makes to a table version."""
    target_df = (
        filter_to_range(table.read(base_version), source_df, model.keys[0])
        if base_version.large_files
        else table.read(base_version)
    )
    return classify_changes(
        source_df, model, scratch, run_count, target_df if base_version.files else None
    )


def merge_with_actions(
    table: Table,
    source_df: DataFrame,
    model: Model,
    scratch: ScratchDir,
    run_count: int,
) -> DataFrame:
    """Upsert rows into the current table version and return them with their ``etl_action``."""
    ensure_target_schema(table, model)
    base_version = table.current()
    classified_df = scratch.save(
        classify_against_version(
            table, base_version, source_df, model, scratch, run_count
        )
    )
    table.commit(
        table.prepare_upsert(
            base_version, net_changes(classified_df, model), model.keys
        )
    )
    return classified_df


def compact_history(warehouse: Warehouse, model: Model) -> None:
    """Rewrite a model's history partitioned by key range, dropping entries superseded by a reload of their run.

    Everything needed to replay a late-arriving run is preserved. Sorting puts rows that are unchanged across
    runs next to each other, so they compress well, and a late run only reads the files covering its key range.
    """
    history = warehouse.history(model)
    if history.current().files:
        latest_df = get_latest_records(
            history.read(), [*model.keys, *_LINEAGE_COLUMNS], _REVISION_COLUMNS
        ).select(*history.current().columns)
        history.overwrite(
            latest_df.repartitionByRange(*model.keys, *RUN_KEYS).sortWithinPartitions(
                *model.keys, *RUN_KEYS
            )
        )


@dataclass(frozen=True)
class Publication:
    """Updates a model's table to reflect all accepted runs in run order, regardless of load order.

    Every accepted row is appended to the model's history. Runs newer than all previously loaded
    runs are merged directly into the table. For a late-arriving or reloaded run, the keys it
    contains now or contained before are recomputed from history. This also rolls back a run
    that a late response has invalidated.

    A load only appends to the history and commits it before the table, so it can safely fail between the two commits.

    Attributes:
        runs: All runs in the load, including rejected ones.
        span: The :data:`RUN_SPAN_AGGREGATES` values for those runs.
    """

    warehouse: Warehouse
    endpoint: Endpoint
    model: Model
    runs: DataFrame
    span: Mapping[str, int]
    scratch: ScratchDir

    def prepare(self, accepted_df: DataFrame, reset: bool = False) -> TableVersion:
        """Write the new data files and return the version to commit. Readers see the old rows until the commit.

        With ``reset``, the table and its history are rebuilt from scratch with only the model's columns.
        """
        model = self.model
        table = self.warehouse.target(self.model)
        history = self.warehouse.history(self.model)
        base_version = table.current()
        history_version = history.current()
        if reset:
            base_version = replace(
                base_version, columns=target_columns(model), files={}
            )
        elif not self.span["count"]:
            return base_version.followed_by()
        previous_run_micros = (
            [int(history_version.receipts[_LATEST_RUN])]
            if history_version.files and not reset
            else []
        )
        token = IdempotencyToken(
            _LATEST_RUN, str(max([*previous_run_micros, self.span["last"] or 0]))
        )

        incoming_df = select(
            accepted_df,
            *RUN_KEYS,
            *model.columns,
            "etl_row_hash",
            etl_endpoint=literal(self.endpoint.name),
        )
        baseline_df = table.read(
            replace(base_version, files={}) if history_version.files else base_version
        )
        is_late = (
            bool(previous_run_micros) and self.span["first"] <= previous_run_micros[0]
        )
        entries_df = union_all(
            [
                baseline_df,
                incoming_df,
                *([self._withdrawals(history)] if is_late else []),
            ]
        )
        entries_df = select(
            entries_df, "*", etl_revision=str(history_version.number + 1)
        )
        if is_late:
            entries_df = self.scratch.save(entries_df)
            history.append(entries_df, token)
            return self._replay(table, base_version, history, entries_df)
        write_history = partial(
            history.overwrite if reset else history.append, entries_df, token
        )
        return run_concurrently(
            self.warehouse.spark,
            [partial(self._merge, table, base_version, accepted_df), write_history],
        )[0]

    def _merge(
        self, table: Table, base_version: TableVersion, accepted_df: DataFrame
    ) -> TableVersion:
        classified_df = classify_against_version(
            table,
            base_version,
            accepted_df,
            self.model,
            self.scratch,
            self.span["count"],
        )
        return table.prepare_upsert(
            base_version, net_changes(classified_df, self.model), self.model.keys
        )

    def _withdrawals(self, history: Table) -> DataFrame:
        """Return a tombstone (an entry with no row hash) for each key from earlier loads of these runs."""
        condition = f"run_at >= timestamp_micros({self.span['first']}) AND etl_endpoint = {literal(self.endpoint.name)}"
        loaded_keys_df = (
            history.read().where(condition).select(*self.model.keys, *_LINEAGE_COLUMNS)
        )
        return attach(loaded_keys_df, self.runs, RUN_KEYS, "semi").distinct()

    def _replay(
        self,
        table: Table,
        base_version: TableVersion,
        history: Table,
        entries_df: DataFrame,
    ) -> TableVersion:
        """Replay history for the keys in ``entries_df``, and upsert or delete the target rows that differ."""
        keys = self.model.keys
        columns = [*self.model.columns, *ETL_COLUMNS]
        legacy_columns = [name for name in base_version.columns if name not in columns]
        row_struct = f"struct({column_list(columns)})"
        expected_df = select(
            self._fold(
                *self.scratch.save_counted(
                    filter_by_keys(history.read(), entries_df, keys)
                )
            ),
            *keys,
            _due=row_struct,
        )
        target_df = select(
            filter_by_keys(table.read(base_version), entries_df, keys),
            *keys,
            *legacy_columns,
            _stored=row_struct,
        )
        diff_df = expected_df.join(target_df, keys, "full").where(
            "NOT _due <=> _stored"
        )
        value_exprs = {
            name: f"_due.{quoted(name)}" for name in columns if name not in keys
        }
        changes_df, change_count = self.scratch.save_counted(
            select(diff_df, *keys, *legacy_columns, **value_exprs)
        )
        if not change_count:
            return base_version.followed_by()
        return table.prepare_upsert(
            base_version,
            changes_df.where("etl_row_hash IS NOT NULL"),
            keys,
            replaced=changes_df,
        )

    def _fold(self, entries_df: DataFrame, entry_count: int) -> DataFrame:
        """Reduce each key's history to its current row. Entries without a run predate the first load."""
        keys = self.model.keys
        baseline_df = entries_df.where("run_at IS NULL").select(
            *self.model.columns, *ETL_COLUMNS
        )
        latest_df = get_latest_records(
            entries_df.where("run_at IS NOT NULL"),
            [*keys, *_LINEAGE_COLUMNS],
            _REVISION_COLUMNS,
        )
        active_df = get_latest_records(
            latest_df.where("etl_row_hash IS NOT NULL"),
            [*keys, *RUN_KEYS],
            ["etl_revision"],
        )
        changes_df = net_changes(
            classify_changes(
                active_df, self.model, self.scratch, entry_count, baseline_df
            ),
            self.model,
        )
        return changes_df.unionByName(baseline_df.join(changes_df, keys, "anti"))
