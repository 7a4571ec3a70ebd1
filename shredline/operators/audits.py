"""Data quality audits on staged rows, used to determine each run's outcome."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shredline.functions.sql_text import column_list, literal, quoted
from shredline.operators.audit_queries import AuditQuery
from shredline.operators.frames import RUN_KEYS, aggregate, attach, select, union_all
from shredline.operators.shred import IS_VALID
from shredline.plans import Endpoint
from shredline.sinks.folders import ScratchDir


def audit_grain(
    df: DataFrame, keys: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Check that the keys are unique across the table, or within each group of ``per`` columns.

    A null in a single-column key fails the check. Composite keys are compared as a whole, using
    null-safe equality.

    Returns:
        ``row_count``, ``null_keys``, ``distinct_keys``, ``repeated_keys``, ``largest_repeat``
        and ``grain_unique``, which is 1 or 0.
    """
    has_null = " OR ".join(f"{quoted(key)} IS NULL" for key in keys)
    counts_df = aggregate(
        aggregate(df, [*per, *keys], _rows="count(*)"),
        per,
        row_count="coalesce(sum(_rows), 0)",
        null_keys=f"coalesce(sum(_rows) FILTER (WHERE {has_null}), 0)",
        distinct_keys=f"count({quoted(keys[0]) if len(keys) == 1 else '*'})",
        repeated_keys="count_if(_rows > 1)",
        largest_repeat="coalesce(max(_rows), 0)",
    )
    return select(counts_df, "*", grain_unique="int(distinct_keys = row_count)")


def sample_duplicate_keys(
    df: DataFrame, keys: Sequence[str], per: Sequence[str] = RUN_KEYS, samples: int = 5
) -> DataFrame:
    """Return the most duplicated keys in each group, with ``duplicate_count`` and ``sample_rank``."""
    duplicates_df = aggregate(df, [*per, *keys], duplicate_count="count(*)").where(
        "duplicate_count > 1"
    )
    rank_expr = f"""row_number() OVER (
        PARTITION BY {column_list(per)} ORDER BY duplicate_count DESC, {column_list(keys)}
    )"""
    return select(duplicates_df, "*", sample_rank=rank_expr).where(
        f"sample_rank <= {samples}"
    )


def count_key_conflicts(
    staged_df: DataFrame, keys: Sequence[str], per: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Count ``repeated_keys`` and ``conflicting_keys`` (row hashes differ) in each group with duplicates."""
    duplicates_df = aggregate(
        staged_df,
        [*per, *keys],
        _rows="count(*)",
        _differ="min(etl_row_hash) != max(etl_row_hash)",
    ).where("_rows > 1")
    return aggregate(
        duplicates_df,
        per,
        repeated_keys="count(*)",
        conflicting_keys="count_if(_differ)",
    )


def assess_runs(
    runs_df: DataFrame,
    model_dfs: Mapping[str, DataFrame],
    endpoint: Endpoint,
    run_keys: Sequence[str] = RUN_KEYS,
) -> DataFrame:
    """Determine which runs can be published. A failure in one model rejects the run for all models.

    Args:
        runs_df: One row per run, with any scan error in ``fault``.
        model_dfs: The shredded rows of each of the endpoint's models, keyed by model name.
        endpoint: The endpoint that the runs belong to.
        run_keys: The columns that identify a run.

    Returns:
        The runs with ``row_counts`` by model, ``rows_published``, a failure ``message``, and the
        first matching ``outcome``: read (the scan failed), invalid (a row failed validation),
        grain (duplicate keys) or ok.
    """
    assessed_df = runs_df.join(
        _compute_validation_stats(model_dfs, endpoint, run_keys), list(run_keys), "left"
    )
    count_exprs = {
        model.name: f"coalesce(_rows_{model.name}, 0)" for model in endpoint.models
    }
    assessed_df = select(
        assessed_df,
        *(name for name in runs_df.columns if name != "fault"),
        outcome="""CASE
            WHEN fault IS NOT NULL THEN 'read'
            WHEN _invalid > 0 THEN 'invalid'
            WHEN _repeated > 0 THEN 'grain'
            ELSE 'ok'
        END""",
        message="""coalesce(
            fault,
            concat('invalid rows: ', _invalid, ', such as ', _error),
            concat('repeated keys: ', _repeated, ', such as in ', _repeating_model)
        )""",
        row_counts=f"map({', '.join(f'{literal(name)}, {sql}' for name, sql in count_exprs.items())})",
    )
    total_expr = " + ".join(f"row_counts[{literal(name)}]" for name in count_exprs)
    return select(
        assessed_df, "*", rows_published=f"IF(outcome = 'ok', {total_expr}, 0)"
    )


def apply_audit_queries(
    assessed_df: DataFrame,
    model_dfs: Mapping[str, DataFrame],
    endpoint: Endpoint,
    scratch: ScratchDir,
    run_keys: Sequence[str] = RUN_KEYS,
    published_dfs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Set the outcome to ``audit`` for runs that fail a model's audit query, listing all failed checks.

    The queries only see runs whose outcome is still ok, so they can assume valid rows and unique keys.
    Those runs also get ``audit_values``, a map from each check's name to its minimum value.
    """
    if not any(model.audit for model in endpoint.models):
        return assessed_df
    assessed_df = scratch.save(assessed_df)
    ok_runs_df = assessed_df.where("outcome = 'ok'").select(*run_keys)
    valid_dfs = {
        name: attach(staged_df, ok_runs_df, run_keys, "semi")
        for name, staged_df in model_dfs.items()
    }
    queries = [
        AuditQuery(ok_runs_df, valid_dfs, endpoint, model, run_keys, published_dfs)
        for model in endpoint.models
        if model.audit
    ]
    checks_df = union_all(query.evaluate(scratch) for query in queries).selectExpr(
        *run_keys, "inline(checks)"
    )
    results_df = aggregate(
        aggregate(
            checks_df,
            [*run_keys, "audit_name"],
            audit_value="min(audit_value)",
            passed="every(passed)",
        ),
        run_keys,
        _failed="nullif(array_join(sort_array(collect_list(IF(passed, NULL, audit_name))), ', '), '')",
        audit_values="map_from_entries(collect_list(struct(audit_name, audit_value)))",
    )
    overrides = {
        "outcome": "IF(_failed IS NULL, outcome, 'audit')",
        "message": "coalesce(message, 'failed audits: ' || _failed)",
        "rows_published": "IF(_failed IS NULL, rows_published, 0)",
    }
    unchanged_columns = (name for name in assessed_df.columns if name not in overrides)
    return select(
        assessed_df.join(results_df, list(run_keys), "left"),
        *unchanged_columns,
        "audit_values",
        **overrides,
    )


def _compute_validation_stats(
    model_dfs: Mapping[str, DataFrame], endpoint: Endpoint, run_keys: Sequence[str]
) -> DataFrame:
    """Count rows, validation errors and duplicate keys for each run, in one pass per model.

    Aggregating strings forces a sort-based aggregation. The early stages therefore only count,
    with each row's first error as an extra grouping key, until the data is small. This can hide
    duplicate keys, but only in runs that are already invalid.
    """
    first_error = "get(etl_errors, 0)"
    error_expr = f"concat({first_error}.column_name, ': ', {first_error}.error)"
    per_key_df = union_all(
        aggregate(
            select(model_dfs[model.name], *run_keys, *model.keys, _error=error_expr),
            [*run_keys, *model.keys, "_error"],
            _model=literal(model.name),
            _rows="count(*)",
        ).drop(*model.keys)
        for model in endpoint.models
    )
    per_error_df = aggregate(
        per_key_df,
        [*run_keys, "_model", "_error"],
        _repeated="count_if(_rows > 1)",
        _rows="sum(_rows)",
    )
    return aggregate(
        per_error_df,
        run_keys,
        _invalid="sum(IF(_error IS NULL, 0, _rows))",
        _error="min(concat(_model, '.', _error))",
        _repeating_model="min(IF(_repeated > 0, _model, NULL))",
        _repeated="sum(_repeated)",
        **{
            f"_rows_{model.name}": f"sum(IF(_model = {literal(model.name)}, _rows, 0))"
            for model in endpoint.models
        },
    )
