"""Tests for grain audits and per-run audit queries."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from shredline import Field, Model, load_backlog
from shredline.loading.staging import stage_backlog
from shredline.operators.audits import audit_grain, sample_duplicate_keys
from tests.building import ITEM, ResponsesBuilder, make_endpoint, items
from tests.comparing import assert_rows, collect_rows

pytestmark = pytest.mark.usefixtures("interpreted")

PART = Model(
    "parts",
    [
        Field("id", "int", "root.id", key=True),
        Field("part", "int", "root.parts[*].n", key=True),
    ],
)


@pytest.mark.parametrize(
    ("rows", "keys", "distinct_keys", "grain_unique"),
    [
        ("(1, 1), (2, 1)", ["a"], 2, 1),
        ("(1, 1), (1, 2)", ["a"], 1, 0),
        ("(1, 1), (NULL, 2)", ["a"], 1, 0),
        ("(1, NULL), (1, 2), (NULL, NULL)", ["a", "b"], 3, 1),
        ("(1, 2), (NULL, NULL), (NULL, NULL)", ["a", "b"], 2, 0),
    ],
)
def test_grain_audit_allows_nulls_only_in_composite_keys(
    spark, rows, keys, distinct_keys, grain_unique
):
    audit_df = audit_grain(spark.sql(f"SELECT * FROM VALUES {rows} AS t(a, b)"), keys)
    assert_rows(
        audit_df.select("distinct_keys", "grain_unique"),
        [(distinct_keys, grain_unique)],
    )


def test_empty_table_passes_grain_audit(spark):
    assert_rows(audit_grain(spark.range(0), ["id"]), [(0, 0, 0, 0, 0, 1)])


def test_samples_most_frequent_duplicate_keys(spark):
    df = spark.sql("SELECT 'r' AS run, explode(array(1, 2, 2, 3, 3, 3, 4, 4)) AS id")
    assert_rows(
        sample_duplicate_keys(df, ["id"], ["run"], samples=2),
        [("r", 3, 3, 1), ("r", 2, 2, 2)],
    )


def get_rejection_messages(spark, scratch, audit, *bodies):
    """Stage one run per response body and return each run's rejection message, or None if accepted."""
    responses = ResponsesBuilder(make_endpoint(replace(ITEM, audit=audit), PART))
    for run, body in enumerate(bodies, 1):
        responses.add(body, run=run)
    runs_df = stage_backlog(responses.backlog(spark), scratch).runs
    return [
        message for (message,) in collect_rows(runs_df.sort("run_at").select("message"))
    ]


def test_audit_fails_on_zero_or_false_and_passes_on_null(spark, scratch):
    audit = "; SELECT count(*) AS has_rows, max(id) < 5 AS small, avg(id - 7) `not seven` FROM {table}; "
    assert get_rejection_messages(spark, scratch, audit, items(1, 2), [], items(7)) == [
        None,
        "failed audits: has_rows",
        "failed audits: not seven, small",
    ]


def test_validation_and_grain_failures_take_precedence_over_audit_query(spark, scratch):
    messages = get_rejection_messages(
        spark,
        scratch,
        "SELECT count(*) = 0 AS empty FROM {table}",
        items(1, 1, "x"),
        items(1, "1"),
    )
    assert messages == [
        "invalid rows: 1, such as items.id: type",
        "repeated keys: 1, such as in items",
    ]


def test_audit_query_skips_rejected_runs(spark, scratch):
    audit = "SELECT assert_true(count(*) = count(DISTINCT id)) IS NULL AS distinct_ids FROM {table}"
    assert (
        get_rejection_messages(spark, scratch, audit, items(1, 2), items(1, 1))[0]
        is None
    )


def test_audit_fails_when_query_returns_no_rows(spark, scratch):
    audit = "SELECT count(*) AS n FROM {table} WHERE name RLIKE '[0-9]{2}' HAVING count(*) > 0 -- two digits"
    assert get_rejection_messages(spark, scratch, audit, items(10), items(1)) == [
        None,
        "failed audits: audit query gave no row",
    ]


@pytest.mark.parametrize(
    "audit",
    [
        """WITH counted AS (SELECT id, count(*) AS n FROM stage_parts GROUP BY id)
        SELECT count(*) = 2 AS complete FROM {table} JOIN counted USING (id)""",
        """SELECT count(DISTINCT id) = count(DISTINCT owner) AS complete
        FROM (SELECT id, NULL AS owner FROM {table} UNION ALL SELECT NULL, id FROM stage_parts)""",
        """SELECT {run}, count(*) = count(part) AS complete
        FROM {table} LEFT JOIN stage_parts USING ({run}, id) GROUP BY {run}""",
        """SELECT {run}, count(id) = 0 AS complete FROM {runs}
        LEFT JOIN (SELECT * FROM {table} ANTI JOIN stage_parts USING ({run}, id)) USING ({run}) GROUP BY {run}""",
        "SELECT count(*) = count(part) AS complete FROM {table} LEFT JOIN stage_parts USING (id)",
        "SELECT count(*) = 0 AS complete FROM {table} ANTI JOIN stage_parts USING (id)",
        "SELECT (SELECT count(*) FROM {table}) = (SELECT count(DISTINCT id) FROM stage_parts) AS complete",
        "SELECT count(*) = 0 AS complete FROM {table} WHERE id NOT IN (SELECT id FROM stage_parts)",
    ],
    ids=[
        "cte",
        "union",
        "left join by run",
        "anti join by run",
        "left join",
        "anti join",
        "scalar",
        "in",
    ],
)
def test_multi_table_audit_query_is_scoped_to_each_run(spark, scratch, audit):
    items_with_parts = [{"id": key, "parts": [{"n": 1}, {"n": 2}]} for key in (1, 2)]
    messages = get_rejection_messages(
        spark, scratch, audit, items_with_parts, [items_with_parts[0], {"id": 2}]
    )
    assert messages == [None, "failed audits: complete"]


@pytest.mark.parametrize(
    ("audit", "error"),
    [
        ("SELECT count(name) / count_if(id > 1) AS ratio FROM {table}", "in ratio"),
        ("SELECT sum(1 / (id - 1)) AS ratio FROM {table}", "DIVIDE_BY_ZERO"),
        (
            "SELECT {run}, count(name) / count_if(id > 1) AS ratio FROM {table} GROUP BY {run}",
            "in ratio",
        ),
        (
            "SELECT 1 / n AS ratio FROM (SELECT count_if(id > 1) AS n FROM {table})",
            "in ratio",
        ),
    ],
    ids=["of aggregates", "inside an aggregate", "by run", "last select"],
)
def test_audit_runtime_error_rejects_only_affected_run(spark, scratch, audit, error):
    messages = get_rejection_messages(
        spark, scratch, audit, items(2), items(1), items(3), items(4)
    )
    assert messages == [None, f"failed audits: audit query error {error}", None, None]


def test_division_by_zero_on_empty_run_rejects_only_that_run(spark, scratch):
    messages = get_rejection_messages(
        spark, scratch, "SELECT count(name) / count(*) FROM {table}", items(1), []
    )
    assert messages[0] is None and "audit query error" in messages[1]


def test_invalid_audit_query_raises_instead_of_rejecting_runs(spark, scratch):
    with pytest.raises(AnalysisException, match="no_such_column"):
        get_rejection_messages(
            spark, scratch, "SELECT max(no_such_column) FROM {table}", items(1)
        )


def test_audit_query_compares_staged_rows_with_pre_load_target(spark, warehouse):
    audit = """SELECT count(*) < 2 AS few_new FROM {table} AS sent
        WHERE NOT EXISTS (SELECT 1 FROM items WHERE items.id = sent.id)"""
    responses = ResponsesBuilder(make_endpoint(replace(ITEM, audit=audit))).add(
        items(1)
    )
    load_backlog(warehouse, responses.backlog(spark))
    report = load_backlog(
        warehouse,
        responses.add(items(1, 2), run=2).add(items(1, 2, 3), run=3).backlog(spark),
    )
    assert_rows(
        report.runs.selectExpr("rows_published", "audit_values['few_new']"),
        [(2, 1.0), (0, 0.0)],
    )
