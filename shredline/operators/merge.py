"""Upsert a backlog of runs into a table, using row hashes for change detection.

Runs are applied in run order: new keys are inserted, existing rows are updated only if their hash
differs, and nothing is deleted. Whether a row changes the table depends only on the previous row
with the same key, so the whole backlog is merged with one shuffle.

Payload columns are packed into one struct, which each sort and window copies as a block of bytes.
Otherwise, each of those operators would have to read and write every column individually.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shredline.functions.sql_text import column_list, quoted
from shredline.operators.evolution import ETL_COLUMNS
from shredline.operators.frames import RUN_KEYS, aggregate, select, union_all
from shredline.operators.windows import with_preceding_aggregates
from shredline.plans import Model
from shredline.sinks.folders import ScratchDir

ACTIONS = ("inserted", "updated", "unchanged")


def classify_changes(
    source_df: DataFrame,
    model: Model,
    scratch: ScratchDir,
    run_count: int,
    target_df: DataFrame | None = None,
) -> DataFrame:
    """Classify each row by its effect on the target table when applied in run order.

    Args:
        source_df: The hashed rows from accepted runs, so at most one per key and run.
        model: The model of the source rows.
        scratch: Scratch directory for the histories of hot keys that appear in many runs.
        run_count: An upper bound on the number of runs.
        target_df: The target table before the first run, if it is non-empty.

    Returns:
        The rows with ``etl_action`` (inserted, updated or unchanged), the ``etl_created_at`` of
        their key, and the existing values of columns that were removed from the model.
    """
    payload_struct = _non_key_struct([*model.columns, "etl_row_hash"], model)
    versions_df = select(
        source_df, *RUN_KEYS, *model.keys, _hash="etl_row_hash", _values=payload_struct
    )
    window_aggregates = {
        "_previous": ("max", "struct(run_at, source_name, _hash)"),
        "_first_run_at": ("min", "run_at"),
    }
    legacy_columns, created_at_expr = [], "coalesce(_first_run_at, run_at)"
    if target_df is not None:
        # Add each existing row to its key's history as a version with null run keys, so it sorts first.
        legacy_columns = [
            name
            for name in target_df.columns
            if name not in (*model.columns, *ETL_COLUMNS)
        ]
        matched_df = target_df.join(
            source_df.select(*model.keys).distinct(), model.keys, "semi"
        )
        preserved_struct = f"struct({column_list(['etl_created_at', *legacy_columns])})"
        versions_df = union_all(
            [
                versions_df,
                select(
                    matched_df, *model.keys, _hash="etl_row_hash", _own=preserved_struct
                ),
            ]
        )
        window_aggregates["_stored"] = ("max", "_own")
        created_at_expr = f"coalesce(_stored.etl_created_at, {created_at_expr})"
    windowed_df = with_preceding_aggregates(
        versions_df,
        window_aggregates,
        by=model.keys,
        order=RUN_KEYS,
        scratch=scratch,
        at_most=run_count + 1,
    )
    return select(
        windowed_df.where("run_at IS NOT NULL").select("*", "_values.*"),
        *RUN_KEYS,
        *model.columns,
        "etl_row_hash",
        etl_action="""CASE
            WHEN _previous IS NULL THEN 'inserted'
            WHEN _previous._hash = _hash THEN 'unchanged'
            ELSE 'updated'
        END""",
        etl_created_at=created_at_expr,
        **{name: f"_stored.{quoted(name)}" for name in legacy_columns},
    )


def net_changes(classified_df: DataFrame, model: Model) -> DataFrame:
    """Return the final row, in the target schema, for each key that the backlog changes.

    The input is usually still partitioned by key. If a hot key was split across partitions, Spark
    keeps only its latest row in each partition before the shuffle.
    """
    columns = [
        name for name in classified_df.columns if name not in (*RUN_KEYS, "etl_action")
    ]
    changes_df = select(
        classified_df.where("etl_action != 'unchanged'"),
        *RUN_KEYS,
        *model.keys,
        _values=_non_key_struct(columns, model),
        etl_updated_at="IF(etl_action = 'updated', run_at, NULL)",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {column_list(model.keys)} ORDER BY run_at DESC, source_name DESC)"
    latest_df = select(changes_df, "*", _age=rank_expr).where("_age = 1")
    return select(latest_df.select("*", "_values.*"), *columns, "etl_updated_at")


def count_actions(classified_df: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Count inserted, updated and unchanged rows per group (per run by default)."""
    count_exprs = {action: f"count_if(etl_action = '{action}')" for action in ACTIONS}
    return aggregate(classified_df, by, **count_exprs)


def change_history(
    classified_df: DataFrame, model: Model, scratch: ScratchDir, run_count: int
) -> DataFrame:
    """Build each key's version history from its inserts and updates.

    Adds ``etl_version``, starting at 1; ``etl_previous``, a struct of the previous version's
    columns; and ``etl_replaced_at``, the run timestamp of the next version.
    """
    window_kwargs = dict(
        by=model.keys, order=RUN_KEYS, scratch=scratch, at_most=run_count
    )
    version_struct = (
        f"struct(run_at, source_name, struct({column_list(model.columns)}) AS columns)"
    )
    changes_df = with_preceding_aggregates(
        classified_df.where("etl_action != 'unchanged'"),
        {"_earlier": ("sum", "1"), "_previous": ("max", version_struct)},
        **window_kwargs,
    )
    changes_df = with_preceding_aggregates(
        changes_df,
        {"etl_replaced_at": ("min", "run_at")},
        descending=True,
        **window_kwargs,
    )
    versioned_df = select(
        changes_df,
        "*",
        etl_version="int(coalesce(_earlier, 0) + 1)",
        etl_previous="_previous.columns",
    )
    return versioned_df.drop("_earlier", "_previous")


def _non_key_struct(columns: Sequence[str], model: Model) -> str:
    return f"struct({column_list(name for name in columns if name not in model.keys)})"
