"""Profiling of shredded rows: per-column error counts, and estimates for sizing keys, limits and merges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shredline.functions.sql_text import column_list, literal, quoted
from shredline.operators.frames import aggregate, create_names_df, select, union_all
from shredline.plans import Model

# HyperLogLog sketches with 2^15 buckets estimate distinct counts with a standard error of about 0.6%.
_SKETCH_BITS = 15
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def count_column_errors(rows: DataFrame, model: Model) -> DataFrame:
    """Count nulls, missing values and type errors for each ``column_name`` in a model.

    Rows are first aggregated by their pattern of nulls and errors, which has low cardinality.
    Only those patterns are then exploded into one row per column.
    """
    null_checks = ", ".join(f"{quoted(name)} IS NULL" for name in model.columns)
    patterns_df = aggregate(
        select(
            rows,
            "etl_errors",
            nulls=f"array({null_checks})",
            source_name="IF(size(etl_errors) > 0, source_name, NULL)",
        ),
        ["etl_errors", "nulls", "source_name"],
        row_count="count(*)",
    )
    names_array = f"array({', '.join(map(literal, model.columns))})"
    exploded_df = patterns_df.selectExpr(
        "*", f"posexplode({names_array}) AS (place, column_name)"
    )
    exploded_df = select(
        exploded_df,
        "*",
        error="get(filter(etl_errors, e -> e.column_name = column_name), 0).error",
    )

    def count_rows_where(condition: str) -> str:
        return f"coalesce(sum(IF({condition}, row_count, 0)), 0)"

    return aggregate(
        union_all(
            [
                exploded_df,
                create_names_df(rows.sparkSession, "column_name", model.columns),
            ]
        ),
        ["column_name"],
        rows_checked=count_rows_where("true"),
        null_values=count_rows_where("nulls[place] AND NOT error <=> 'type'"),
        missing_errors=count_rows_where("error = 'missing'"),
        type_errors=count_rows_where("error = 'type'"),
        sources_affected="count(DISTINCT IF(error IS NULL, NULL, source_name))",
    )


def estimate_keys(rows: DataFrame, model: Model) -> DataFrame:
    """Return one row with the exact ``row_count`` and the estimated distinct key count, ``approx_keys``."""
    estimate_expr = _distinct_estimate(f"xxhash64({column_list(model.keys)})")
    return aggregate(
        rows, [], row_count="count(*)", approx_keys=f"least({estimate_expr}, count(*))"
    )


def estimate_quantiles(
    rows: DataFrame, column: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact ``row_count``, minimum and maximum, and the named approximate quantiles per group."""
    probabilities = ", ".join(map(str, quantiles.values()))
    stats_df = aggregate(
        rows,
        by,
        row_count="count(*)",
        **{
            f"{bound}_{column}": f"{bound}({quoted(column)})"
            for bound in ("min", "max")
        },
        _quantiles=f"approx_percentile({quoted(column)}, array({probabilities}), {_QUANTILE_ACCURACY})",
    )
    quantile_exprs = {
        name: f"_quantiles[{index}]" for index, name in enumerate(quantiles)
    }
    return select(stats_df, "*", **quantile_exprs).drop("_quantiles")


def profile_columns(rows: DataFrame, model: Model) -> DataFrame:
    """Return row and null counts, maximum string length and approximate distinct count per ``column_name``."""
    cell_structs = ", ".join(f"""named_struct(
            'digest', IF({quoted(column.name)} IS NULL, NULL, xxhash64({quoted(column.name)})),
            'length', {f"length({quoted(column.name)})" if column.type == "str" else "int(NULL)"}
        )""" for column in model.fields)
    profiles_df = aggregate(
        rows.selectExpr(f"posexplode(array({cell_structs})) AS (place, cell)"),
        ["place"],
        row_count="count(*)",
        null_count="count_if(cell.digest IS NULL)",
        max_length="max(cell.length)",
        approx_distinct=_distinct_estimate("cell.digest"),
    )
    names_array = f"array({', '.join(map(literal, model.columns))})"
    named_profiles_df = select(
        profiles_df, "*", column_name=f"{names_array}[place]"
    ).drop("place")
    column_names_df = create_names_df(rows.sparkSession, "column_name", model.columns)
    count_columns = ["row_count", "null_count", "approx_distinct"]
    return column_names_df.join(named_profiles_df, "column_name", "left").fillna(
        0, count_columns
    )


def _distinct_estimate(hash_expr: str) -> str:
    return f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_SKETCH_BITS}))"
