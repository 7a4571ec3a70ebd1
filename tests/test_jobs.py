"""Compare every job with the sequential loader and reference SQL, using landing tables with edge-case runs added."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import duckdb
import pytest

from shredline import catalog
from shredline.catalog import weather
from shredline.catalog.payments import CHARGE
from shredline.jobs import (
    audits,
    database,
    discovery,
    incremental,
    loads,
    lookups,
    merges,
    paging,
    profiles,
    recovery,
    reports,
    responses,
    shredding,
    sql,
    validation,
    warehousing,
)
from shredline.plans.declared import registry_from_json
from tests import sequential
from tests.comparing import assert_rows, collect_rows
from tests.job_columns import EXPECTED_SCHEMAS, format_schema
from tests.running import started_jobs
from tests.sequential.loader import TargetTable

MODULES = (
    loads,
    incremental,
    recovery,
    database,
    paging,
    responses,
    lookups,
    discovery,
    shredding,
)
MODULES += (validation, audits, merges, reports, warehousing)
JOBS = [
    job
    for module in MODULES
    for name, job in vars(module).items()
    if name in sequential.EXPECTED and job.__module__ == module.__name__
]
SQL_JOBS = [
    job for job in JOBS if Path(sql.__file__).with_name(f"{job.__name__}.sql").exists()
]


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture(scope="module")
def started(request, spark, landed):
    with started_jobs(request, lambda job: job(spark, landed.folder)) as futures:
        yield futures


@pytest.fixture
def result(started, job):
    return started[job].result()


@parametrize_jobs(*JOBS)
def test_job_matches_sequential_loader(job, result, landed):
    nondeterministic_columns = sequential.NONDETERMINISTIC_COLUMNS.get(job.__name__, [])
    assert_rows(
        result.drop(*nondeterministic_columns),
        sequential.EXPECTED[job.__name__](landed),
    )


@parametrize_jobs(
    *JOBS,
    loads.load_declared_endpoint,
    *(getattr(profiles, name) for name in EXPECTED_SCHEMAS if "approx_" in name),
)
def test_job_matches_expected_schema(job, result):
    assert format_schema(result) == EXPECTED_SCHEMAS[job.__name__]


@parametrize_jobs(*SQL_JOBS)
def test_job_matches_reference_sql(job, result, landed):
    with duckdb.connect() as connection:
        for table_path in Path(landed.folder).iterdir():
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(sql.load_job_sql(job.__name__))
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


@parametrize_jobs(loads.load_all_sources)
def test_every_failed_run_has_error_message(job, result):
    assert {outcome for (outcome,) in collect_rows(result.select("outcome"))} == {
        "ok",
        "read",
        "invalid",
        "grain",
    }
    assert result.where("(outcome = 'ok') != (message IS NULL)").isEmpty()


@parametrize_jobs(responses.extract_records)
def test_extracted_json_matches_source_record(job, result, landed):
    pages_by_id = {page.response_id: page for page in landed.answers(catalog.INVOICES)}
    extracted_df = result.where("endpoint_name = 'invoices'").select(
        "response_id", "position", "record_json"
    )
    for response_id, position, record_json in collect_rows(extracted_df):
        assert json.loads(record_json) == pages_by_id[response_id].records[position]


@parametrize_jobs(loads.load_declared_endpoint)
def test_declared_endpoint_applies_its_rules_and_audit(job, result, landed):
    declaration = Path(catalog.__file__).with_name("receivables.json").read_text()
    [endpoint] = registry_from_json(declaration).services[0].endpoints

    def passes_quality_checks(run):
        amount_due = {
            row.key: row.values["amount_due"] for row in run.rows["receivables"]
        }
        amount_billed = defaultdict(float)
        for line in run.rows["receivable_lines"]:
            amount_billed[line.key[:1]] += (
                line.values["quantity"] * line.values["unit_price"]
            )
        return (
            not any(amount < 0 for amount in amount_due.values())
            and all(
                line.values["quantity"] > 0 for line in run.rows["receivable_lines"]
            )
            and all(
                abs(amount_due[key] - amount_billed[key]) < 0.005
                for key in amount_billed
            )
        )

    runs = landed.runs(endpoint)
    accepted_runs = [run for run in runs if run.ok and passes_quality_checks(run)]
    assert 0 < len(accepted_runs) < sum(run.ok for run in runs)
    expected = []
    for model in endpoint.models:
        rows = TargetTable(model).load(accepted_runs).tuples()
        counts = (
            len(accepted_runs),
            len(runs) - len(accepted_runs),
            len(rows),
            sum(bool(row[-1]) for row in rows),
        )
        expected.append((model.name, endpoint.name, *counts))
    assert_rows(result, expected)


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= (max(0.02 * exact, 1) if exact else 0)


@parametrize_jobs(profiles.approx_key_counts)
def test_approx_key_counts_are_within_tolerance(job, result, landed):
    counts_by_model = {name: counts for name, *counts in collect_rows(result)}
    for endpoint in (
        catalog.PRODUCTS,
        catalog.CHARGES,
        catalog.TICKERS,
        catalog.WEATHER,
    ):
        for model in (
            [weather.HOURLY] if endpoint is catalog.WEATHER else endpoint.models
        ):
            keys = [
                row.key for row in landed.rows(endpoint, model) if None not in row.key
            ]
            row_count, estimate = counts_by_model.pop(model.name)
            assert row_count == len(keys)
            assert_within_tolerance(estimate, len(set(keys)))
    assert not counts_by_model


@parametrize_jobs(profiles.approx_amount_quantiles)
def test_approx_quantiles_are_input_values_within_rank_tolerance(job, result, landed):
    amounts_by_currency = defaultdict(list)
    for row in landed.valid_rows(catalog.CHARGES, CHARGE):
        amounts_by_currency[row.values["currency"]].append(row.values["amount"])
    for currency, count, min_amount, max_amount, *estimates in collect_rows(result):
        amounts = sorted(amounts_by_currency.pop(currency))
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) - 1
                <= quantile * count
                <= bisect_right(amounts, estimate) + 1
            )
    assert not amounts_by_currency


@parametrize_jobs(profiles.approx_column_profile)
def test_column_profile_is_exact_except_for_distinct_counts(job, result, landed):
    rows = landed.valid_rows(catalog.CHARGES, CHARGE)
    profiles_by_column = {name: profile for name, *profile in collect_rows(result)}
    assert set(profiles_by_column) == set(CHARGE.columns)
    for field in CHARGE.fields:
        values = [
            row.values[field.name] for row in rows if row.values[field.name] is not None
        ]
        max_length = (
            max(map(len, values), default=None) if field.type == "str" else None
        )
        assert profiles_by_column[field.name][:3] == [
            len(rows),
            len(rows) - len(values),
            max_length,
        ]
        assert_within_tolerance(profiles_by_column[field.name][3], len(set(values)))
