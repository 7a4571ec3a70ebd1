"""Small DataFrame helpers, and the columns that identify a run."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.functions.sql_text import column_list, literal, quoted

# A run is one fetch of an endpoint for one source. Sorting by these columns gives run order.
RUN_KEYS = ("run_at", "source_name")


def select(frame: DataFrame, *columns: str, **expressions: str) -> DataFrame:
    """Select the named columns, followed by SQL expressions aliased to their keyword names."""
    quoted_columns = (name if name == "*" else quoted(name) for name in columns)
    return frame.selectExpr(*quoted_columns, *_alias_expressions(expressions))


def aggregate(frame: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Compute SQL aggregates per group. Spark applies partial aggregation before the shuffle."""
    return frame.groupBy(*by).agg(*map(F.expr, _alias_expressions(aggregates)))


def evaluate_once(frame: DataFrame, *columns: str, **expressions: str) -> DataFrame:
    """Like :func:`select`, but prevent expensive expressions from being re-evaluated.

    Predicate pushdown copies a projected expression into every filter that references it. The
    optimizer does not look inside generators, so the expressions are wrapped in a single-row one.
    """
    generator = f"inline(array(struct({', '.join(_alias_expressions(expressions))})))"
    return frame.selectExpr(*map(quoted, columns), generator)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per group by ``order``. Aggregates replace columns of the same name."""
    value_columns = column_list(
        name for name in rows.columns if name not in (*by, *aggregates)
    )
    latest_expr = f"max_by(struct({value_columns}), struct({column_list(order)}))"
    return aggregate(rows, by, _last=latest_expr, **aggregates).select(
        *by, "_last.*", *aggregates
    )


def attach(
    rows: DataFrame, details: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join from ``rows`` to ``details`` on possibly skewed keys.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Using a struct as
    the join key guarantees both. It also makes the join null-safe.
    """
    join_key = f"struct({column_list(on)})"
    keyed_details_df = select(details, "*", _join_key=join_key).drop(*on)
    return (
        select(rows, "*", _join_key=join_key)
        .join(keyed_details_df, "_join_key", how)
        .drop("_join_key")
    )


def filter_to_range(target_df: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter the target to the min/max range of ``column`` in ``rows``, to enable file skipping."""
    is_timestamp = dict(rows.dtypes)[column] == "timestamp"
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    bounds = map(F.lit, rows.agg(F.min(value), F.max(value)).first())
    return target_df.where(
        F.col(column).between(
            *map(F.timestamp_micros, bounds) if is_timestamp else bounds
        )
    )


def filter_by_keys(
    target_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return target rows whose keys appear in ``rows``, skipping files outside the first key's range."""
    return filter_to_range(target_df, rows, keys[0]).join(
        rows.select(*keys).distinct(), list(keys), "semi"
    )


def extract_identifiers(query: str) -> set[str]:
    """Return a query's lowercased word tokens, a superset of the table names it references."""
    return set(re.findall(r"\w+", query.lower()))


def run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SELECT that references DataFrames by name, without registering those names in the session."""
    referenced_tables = {
        name: df
        for name, df in tables.items()
        if name.lower() in extract_identifiers(query)
    }
    if not referenced_tables:
        return spark.sql(query)
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{table_{name}}})"
        for name in referenced_tables
    )
    escaped_query = query.strip("; \t\r\n").replace("{", "{{").replace("}", "}}")
    format_args = {f"table_{name}": df for name, df in referenced_tables.items()}
    return spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_query}\n)", **format_args)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Partitions on a lost executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name, so that reports also list names without data."""
    return spark.sql(
        f"SELECT explode(array({', '.join(map(literal, names))})) AS {quoted(column)}"
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and Spark SQL types."""
    null_exprs = _alias_expressions(
        {name: f"CAST(NULL AS {sql_type})" for name, sql_type in columns.items()}
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {quoted(name)}" for name, sql in expressions.items()]
