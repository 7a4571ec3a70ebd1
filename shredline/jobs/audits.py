"""Audit reports for key uniqueness and reconciliation of totals."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shredline import catalog
from shredline.catalog import billing, cast, forum, payments, shop, weather
from shredline.functions.coercion import as_int
from shredline.functions.json_values import DOCUMENT_ROOT, value_at
from shredline.functions.sql_text import literal
from shredline.jobs.common import (
    read_parsed_responses,
    for_each_endpoint,
    compute_from_delivery,
    stage_endpoint,
    with_model_name,
)
from shredline.loading.reading import ScanOutput
from shredline.operators.audit_queries import AuditQuery
from shredline.operators.audits import audit_grain, sample_duplicate_keys
from shredline.operators.frames import RUN_KEYS, aggregate, select, union_all
from shredline.operators.shred import IS_VALID, prepare_for_stage, valid_rows
from shredline.plans import Endpoint, Model
from shredline.sinks.folders import ScratchDir
from shredline.sources.landing import LandingZone

_RUN_KEYS = ["source_name", "run_at"]

MERGE_SOURCE_KEYS = {
    "orders": ["o_orderkey"],
    "events": ["event_id"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "conversations": ["conv_id", "turn"],
}

CHARGE_CHECKS = """
    SELECT
        count(*) AS has_rows,
        every(amount_refunded <= amount) AS refunds_within_amount,
        every(amount_captured <= amount) AS captures_within_amount,
        avg(int(livemode)) AS live_share,
        avg(outcome_risk_score) AS mean_risk_score
    FROM {table}
"""


def audit_grain_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ids are unique in each complete run of posts, characters and products."""
    return _audit_grain_per_run(
        spark,
        data_dir,
        (catalog.POSTS, forum.POST),
        (catalog.CHARACTERS, cast.CHARACTER),
        (catalog.PRODUCTS, shop.PRODUCT),
    )


def audit_grain_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the composite keys of child tables are unique in each complete run."""
    return _audit_grain_per_run(
        spark,
        data_dir,
        (catalog.PRODUCTS, shop.REVIEW),
        (catalog.WEATHER, weather.HOURLY),
        (catalog.INVOICES, billing.INVOICE_PAYMENT),
    )


def audit_table_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in flat tables before they are used as merge sources."""
    zone = LandingZone(spark, data_dir)
    return union_all(
        audit_grain(zone.table(name), keys).selectExpr(
            f"{literal(name)} AS table_name", "* EXCEPT (null_keys)"
        )
        for name, keys in MERGE_SOURCE_KEYS.items()
    )


def duplicate_key_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five of the most duplicated review keys per run, to debug a failed key audit."""

    def sample_duplicates(scan_output: ScanOutput) -> DataFrame:
        reviews = scan_output.rows(shop.REVIEW.without_texts()).where(IS_VALID)
        duplicates = sample_duplicate_keys(reviews, shop.REVIEW.keys)
        return duplicates.select(
            *_RUN_KEYS, "sample_rank", *shop.REVIEW.keys, "duplicate_count"
        )

    return compute_from_delivery(spark, data_dir, catalog.PRODUCTS, sample_duplicates)


def audit_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between transaction totals and item sums in each run that reaches the audit."""
    models = [replace(model, audit=None) for model in catalog.TRANSACTIONS.models]
    stage = stage_endpoint(
        spark, data_dir, replace(catalog.TRANSACTIONS, models=models).without_texts()
    )
    item_sums = aggregate(
        stage.accepted(billing.TRANSACTION_ITEM).withColumnRenamed(
            "transaction_id", "id"
        ),
        [*_RUN_KEYS, "id"],
        item_cents="sum(CAST(unit_price_cents AS decimal(38, 0)))",
    )
    transactions = stage.accepted(billing.TRANSACTION).join(
        item_sums, [*_RUN_KEYS, "id"], "left"
    )
    totals = aggregate(
        union_all([transactions, stage.accepted_runs]),
        _RUN_KEYS,
        checked="count(item_cents)",
        without_items="count(id) - count(item_cents)",
        mismatches="count_if(total_cents != item_cents)",
        first_mismatch_id="min(id) FILTER (WHERE total_cents != item_cents)",
    )
    return select(
        totals,
        "*",
        item_amount_matches_transaction="int(checked > 0 AND mismatches = 0)",
    )


def audit_scorecard(
    spark: SparkSession, data_dir: str, audit: str = CHARGE_CHECKS
) -> DataFrame:
    """Evaluate an audit query on each run's valid charges and return each check's value and result."""
    model = replace(payments.CHARGE, audit=audit)
    runs = (
        LandingZone(spark, data_dir)
        .responses(catalog.CHARGES)
        .select(*RUN_KEYS)
        .distinct()
    )
    charges = valid_rows(
        read_parsed_responses(spark, data_dir, catalog.CHARGES), catalog.CHARGES, model
    )
    query = AuditQuery(
        runs, {model.name: prepare_for_stage(charges, model)}, catalog.CHARGES, model
    )
    results = query.evaluate(ScratchDir.until_exit(spark))
    return results.selectExpr(
        *_RUN_KEYS,
        "inline(checks)",
        "NOT array_contains(checks.passed, false) AS run_passed",
    )


def invoice_totals(tables: Iterable[DataFrame], per: Sequence[str]) -> DataFrame:
    """Count and sum the lines and payments per invoice across the three invoice tables.

    A union avoids join fan-out, so a line with several payments is counted only once.
    """
    return aggregate(
        union_all(tables),
        [*per, "invoice_id"],
        total_amount="max(total_amount)",
        line_count="count(quantity)",
        payment_count="count(txn_id)",
        lines_amount="coalesce(sum(quantity * unit_price), 0)",
        paid_amount="coalesce(sum(txn_amount), 0)",
    )


def audit_invoice_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged invoice's total with its lines, and its lines with their payments."""
    stage = stage_endpoint(spark, data_dir, catalog.INVOICES.without_texts())
    return select(
        invoice_totals(map(stage.accepted, catalog.INVOICES.models), per=_RUN_KEYS),
        "*",
        total_matches="abs(total_amount - lines_amount) < 0.005",
        fully_paid="abs(paid_amount - lines_amount) < 0.005",
    )


def audit_reported_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scan's distinct product count with the total reported by the API."""

    def compare_totals(scan_output: ScanOutput) -> DataFrame:
        total_expr = value_at("document", (*DOCUMENT_ROOT, "total"))
        pages = select(
            scan_output.pages, *_RUN_KEYS, "record_count", raw_total=total_expr
        )
        product_ids = (
            scan_output.rows(shop.PRODUCT.only("id"))
            .select(*_RUN_KEYS, "id")
            .distinct()
        )
        reported_totals = select(
            pages, *_RUN_KEYS, "record_count", total=as_int("raw_total")
        )
        totals = aggregate(
            union_all([scan_output.complete_runs, reported_totals, product_ids]),
            _RUN_KEYS,
            reported_total="max(total)",
            delivered_records="coalesce(sum(record_count), 0)",
            distinct_ids="count(id)",
        )
        return select(
            totals,
            "*",
            shortfall="try_subtract(reported_total, distinct_ids)",
            complete="reported_total = distinct_ids",
        )

    return compute_from_delivery(spark, data_dir, catalog.PRODUCTS, compare_totals)


def _audit_grain_per_run(
    spark: SparkSession, data_dir: str, *audited: tuple[Endpoint, Model]
) -> DataFrame:
    """Audit the grain of one model per endpoint in each complete run, reading only key columns."""
    count_columns = ["row_count", "null_keys", "distinct_keys"]

    def audit_runs(scan_output: ScanOutput) -> DataFrame:
        [model] = scan_output.endpoint.models
        grain_stats = audit_grain(scan_output.rows(model), model.keys, per=_RUN_KEYS)
        run_stats = scan_output.complete_runs.join(grain_stats, _RUN_KEYS, "left")
        return with_model_name(
            run_stats.fillna(0, count_columns).fillna(1, ["grain_unique"]), model
        )

    key_only_endpoints = [endpoint.keys_only(model) for endpoint, model in audited]
    report = for_each_endpoint(
        spark,
        key_only_endpoints,
        lambda endpoint: compute_from_delivery(spark, data_dir, endpoint, audit_runs),
    )
    return report.select("model", *_RUN_KEYS, *count_columns, "grain_unique")
