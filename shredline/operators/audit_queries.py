"""User-defined audit SQL: any SELECT, written as if the staging tables held a single run.

``{table}`` is the model's staging table, ``stage_<model>`` is any staging table of the endpoint, and
a bare model name refers to its production table as of before the load::

    SELECT count(*) = 0 AS all_known FROM {table} AS sent
    WHERE NOT EXISTS (SELECT 1 FROM products WHERE products.id = sent.product_id)

The query becomes a lateral subquery over the runs, which Spark decorrelates into joins and aggregates
keyed by run. That fails if a *staging table* is on the optional side of an outer, semi or anti join, or
is read by a subquery expression. Such a query is executed once per run instead. For large numbers
of runs, group by run explicitly: ``{run}`` expands to the columns that identify a run, and
``{runs}`` to the table of all runs, including those without rows::

    SELECT {run}, count(*) = count(line_id) AS all_have_lines
    FROM {table} LEFT JOIN stage_lines USING ({run}, invoice_id) GROUP BY {run}

A data error, such as a division by zero, fails only the run that caused it. In the final projection
of a result column it is usually caught inline. Elsewhere, such as inside an aggregate, the runs
are bisected to find the failing one, which requires additional queries.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row

from shredline.functions.sql_text import column_list, literal, quoted
from shredline.operators.frames import RUN_KEYS, run_query, select
from shredline.plans import Endpoint, Model
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir, unique_name

NO_RESULT = "audit query gave no row"
ERROR = "audit query error"

# SQLSTATE classes of data-dependent errors: cardinality violations, data exceptions and user-raised errors.
_DATA_ERROR = re.compile(
    r"\[([A-Z_.]+)\](?:(?!SQLSTATE).)*SQLSTATE: (?:21|22|P0)", re.DOTALL
)
_CANNOT_DECORRELATE = re.compile(r"\[(?:UNSUPPORTED_SUBQUERY|INTERNAL_ERROR)")
_RUNS_PER_BATCH = 8


class AuditQuery:
    """Evaluates a model's audit query against a set of runs.

    The output has one row per query result row, with the run keys and a ``checks`` array: the ``audit_name``,
    ``audit_value`` and ``passed`` of each result column. Only 0 fails; null passes. A run that returns
    no rows or raises an error gets a single failed check stating the reason.

    Args:
        runs: The runs to audit, including those without rows.
        rows: The rows of each of the endpoint's models, by model name.
        endpoint: The endpoint whose staging tables the query may read.
        audited_model: The model that defines the query.
        run_keys: The columns that identify a run.
        published: The production tables that the query may read, by name.
    """

    def __init__(
        self,
        runs: DataFrame,
        rows: Mapping[str, DataFrame],
        endpoint: Endpoint,
        audited_model: Model,
        run_keys: Sequence[str] = RUN_KEYS,
        published: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._runs = runs.select(*run_keys)
        self._unit = list(run_keys)
        self._published = published or {}
        self._stages = {
            model.stage_name: rows[model.name].select(
                *run_keys, *model.columns, "etl_row_hash"
            )
            for model in endpoint.models
        }
        self._groups_by_run = "{run}" in audited_model.audit
        self._text = audited_model.audit.strip("; \t\r\n") + "\n"
        for placeholder, replacement in {
            "table": audited_model.stage_name,
            "run": column_list(run_keys),
            "runs": "audited_runs",
        }.items():
            self._text = self._text.replace(f"{{{placeholder}}}", replacement)
        self._names = [
            name for name in self._as_written("true").columns if name not in run_keys
        ]

    def evaluate(self, scratch: ScratchDir) -> DataFrame:
        """Evaluate the query for every run, materialize the results and return them."""
        output_dir = f"{scratch.path}/{unique_name('audit')}"
        self._evaluate_share(output_dir, 1, 0)
        checks_type = (
            "array<struct<audit_name: string, audit_value: double, passed: boolean>>"
        )
        empty_df = select(self._runs, "*", checks=f"CAST(NULL AS {checks_type})").limit(
            0
        )
        empty_df.write.mode("ignore").parquet(output_dir)
        return (
            scratch.spark.read.schema(empty_df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(output_dir)
        )

    def for_all(self, condition: str = "true") -> DataFrame:
        """Build a single query that audits all runs matching ``condition``."""
        if self._groups_by_run:
            results_df = select(
                self._as_written(condition), *self._unit, result=self._guarded_values()
            )
            return self._as_checks(
                self._runs.where(condition).join(results_df, self._unit, "left")
            )
        join_condition = " AND ".join(
            f"staged.{name} = audited_run.{name}" for name in self._unit
        )
        stage_ctes = ", ".join(
            f"{name} AS (SELECT * EXCEPT ({column_list(self._unit)}) FROM every_{name} staged WHERE {join_condition})"
            for name in self._stages
        )
        lateral_sql = f"""
            SELECT audited_run.*, audit.result FROM audited_runs AS audited_run
            LEFT JOIN LATERAL (WITH {stage_ctes} SELECT {self._guarded_values()} AS result FROM ({self._text})) AS audit
        """
        tables = {
            f"every_{name}": df.where(condition) for name, df in self._stages.items()
        }
        return self._as_checks(self._query(lateral_sql, tables, condition))

    def _evaluate_share(self, output_dir: str, num_buckets: int, bucket: int) -> None:
        condition = (
            f"pmod(xxhash64({column_list(self._unit)}), {num_buckets}) = {bucket}"
        )
        try:
            _write_part(self.for_all(condition), output_dir)
            return
        except (PySparkException, Py4JJavaError) as error:
            is_data_error = _DATA_ERROR.search(str(error))
            if not is_data_error and not _CANNOT_DECORRELATE.search(str(error)):
                raise
        runs = self._runs.where(condition)
        if is_data_error and runs.count() > 2:
            for sub_bucket in (bucket, bucket + num_buckets):
                self._evaluate_share(output_dir, 2 * num_buckets, sub_bucket)
            return
        run_keys_df = select(runs, *self._unit[1:], run_at="unix_micros(run_at)")
        for batch in batched(run_keys_df.toLocalIterator(), _RUNS_PER_BATCH):
            run_concurrently(
                runs.sparkSession,
                [partial(self._evaluate_run, output_dir, run) for run in batch],
            )

    def _evaluate_run(self, output_dir: str, run: Row) -> None:
        key_predicates = (
            f"{quoted(name)} = {literal(str(run[name]))}" for name in self._unit[1:]
        )
        condition = " AND ".join(
            [f"run_at = timestamp_micros({run.run_at})", *key_predicates]
        )
        results_df = select(self._as_written(condition), result=self._guarded_values())
        joined_df = self._query(
            "SELECT * FROM audited_runs LEFT JOIN audit",
            {"audit": results_df},
            condition,
        )
        try:
            _write_part(self._as_checks(joined_df), output_dir)
        except (PySparkException, Py4JJavaError) as error:
            if not (error_match := _DATA_ERROR.search(str(error))):
                raise
            _write_part(
                select(
                    self._runs.where(condition),
                    "*",
                    checks=_failed_checks_expr(f"{ERROR} {error_match[1]}"),
                ),
                output_dir,
            )

    def _as_written(self, condition: str) -> DataFrame:
        columns_to_drop = [] if self._groups_by_run else self._unit
        tables = {
            name: df.where(condition).drop(*columns_to_drop)
            for name, df in self._stages.items()
        }
        return self._query(self._text, tables, condition)

    def _query(
        self, sql: str, tables: Mapping[str, DataFrame], condition: str
    ) -> DataFrame:
        all_tables = {
            **self._published,
            **tables,
            "audited_runs": self._runs.where(condition),
        }
        return run_query(self._runs.sparkSession, sql, all_tables)

    def _guarded_values(self) -> str:
        """Build a SQL array of the result columns as bytes. ``try_to_binary`` turns any evaluation error into null."""
        string_exprs = (
            f"coalesce(string(try_cast({quoted(name)} AS double)), '')"
            for name in self._names
        )
        return f"""array({", ".join(f"try_to_binary({expr}, 'utf-8')" for expr in string_exprs)})"""

    def _as_checks(self, results_df: DataFrame) -> DataFrame:
        value_exprs = {
            name: f"result[{index}]" for index, name in enumerate(self._names)
        }
        error_clauses = (
            f"WHEN {value} IS NULL THEN {_failed_checks_expr(f'{ERROR} in {name}')}"
            for name, value in value_exprs.items()
        )
        check_exprs = (
            _check_expr(name, f"try_cast(string({value}) AS double)")
            for name, value in value_exprs.items()
        )
        no_result_clause = (
            f"WHEN result IS NULL THEN array({_check_expr(NO_RESULT, '0D')})"
        )
        case_expr = f"CASE {no_result_clause} {' '.join(error_clauses)} ELSE array({', '.join(check_exprs)}) END"
        return select(results_df, *self._unit, checks=case_expr)


def _write_part(results_df: DataFrame, output_dir: str) -> None:
    results_df.write.parquet(f"{output_dir}/{unique_name('part')}")


def _check_expr(name: str, value: str) -> str:
    return f"named_struct('audit_name', {literal(name)}, 'audit_value', {value}, 'passed', NOT {value} <=> 0)"


def _failed_checks_expr(name: str) -> str:
    return f"array(named_struct('audit_name', {literal(name)}, 'audit_value', double(NULL), 'passed', false))"
