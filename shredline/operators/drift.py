"""Checks for drift that a merge cannot detect, because it never deletes rows and trusts the stored hashes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shredline.functions.hashing import row_hash_input, to_hex
from shredline.functions.sql_text import column_list, literal, quoted
from shredline.operators.frames import (
    RUN_KEYS,
    aggregate,
    attach,
    evaluate_once,
    create_names_df,
    get_latest_records,
    select,
)
from shredline.plans import Field, Model


def find_rows_missing_from_source(
    target_df: DataFrame, source_df: DataFrame, model: Model
) -> DataFrame:
    """Return target rows whose key is missing from the source, with their ``last_loaded_at``."""
    missing_df = target_df.join(
        source_df.select(*model.keys).distinct(), model.keys, "anti"
    )
    return select(
        missing_df, "*", last_loaded_at="coalesce(etl_updated_at, etl_created_at)"
    )


def find_orphaned_children(
    parents_df: DataFrame,
    children_df: DataFrame,
    child_model: Model,
    parent_keys: Mapping[str, str],
) -> DataFrame:
    """Return the latest version of each child that is missing from its parent's latest version.

    Args:
        parents_df: The parent rows from all accepted runs.
        children_df: The child rows from the same runs.
        child_model: The model of the child rows.
        parent_keys: Maps each foreign key column in the child to the parent's key column.

    Returns:
        Child rows with their run keys and ``parent_run_at``, when the parent was last received.
    """
    latest_parents_df = aggregate(
        select(
            parents_df,
            *RUN_KEYS,
            **{
                foreign_key: quoted(parent_key)
                for foreign_key, parent_key in parent_keys.items()
            },
        ),
        list(parent_keys),
        _parent_run="max(struct(run_at, source_name))",
    )
    joined_df = attach(
        get_latest_records(children_df, child_model.keys, RUN_KEYS),
        latest_parents_df,
        list(parent_keys),
    )
    orphaned_df = joined_df.where("struct(run_at, source_name) < _parent_run")
    return select(orphaned_df, *children_df.columns, parent_run_at="_parent_run.run_at")


def find_hash_mismatches(target_df: DataFrame, model: Model) -> DataFrame:
    """Return the keys of rows whose ``stored_hash`` differs from the ``computed_hash`` of their values."""
    hashes_df = evaluate_once(
        target_df,
        *model.keys,
        stored_hash=to_hex("etl_row_hash"),
        computed_hash=f"md5({row_hash_input(model)})",
    )
    return hashes_df.where("NOT stored_hash <=> computed_hash")


def count_column_changes(history_df: DataFrame, model: Model) -> DataFrame:
    """Count how often each non-key ``column_name`` changed in a table's change history.

    ``updates`` counts the updates that changed the column, ``sole_updates`` those that changed
    no other column, and ``keys_changed`` the distinct keys affected. As in the row hash,
    null and "" are treated as equal.
    """
    non_key_fields = [column for column in model.fields if not column.key]

    def name_if_changed(column: Field) -> str:
        old = f"etl_previous.{quoted(column.name)}"
        new = quoted(column.name)
        if column.spark_type == "string":
            old = f"nullif({old}, '')"
            new = f"nullif({new}, '')"
        return f"IF({old} <=> {new}, NULL, {literal(column.name)})"

    updates_df = evaluate_once(
        history_df.where("etl_version > 1"),
        _key=f"struct({column_list(model.keys)})",
        _changed=f"array_compact(array({', '.join(map(name_if_changed, non_key_fields))}))",
    )
    counts_df = aggregate(
        select(updates_df, "*", column_name="explode(_changed)"),
        ["column_name"],
        updates="count(*)",
        sole_updates="count_if(size(_changed) = 1)",
        keys_changed="count(DISTINCT _key)",
    )
    column_names_df = create_names_df(
        history_df.sparkSession,
        "column_name",
        [column.name for column in non_key_fields],
    )
    return column_names_df.join(counts_df, "column_name", "left").fillna(0)
