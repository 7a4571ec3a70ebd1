"""Expected results of the validation, audit and reporting jobs."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from shredline import catalog
from shredline.catalog import CHARACTERS, CHARGES, INVOICES, PRODUCTS, TICKERS, WEATHER
from shredline.catalog.payments import CHARGE
from shredline.catalog.shop import REVIEW
from shredline.jobs.audits import MERGE_SOURCE_KEYS
from tests.sequential.loader import TargetTable, item_sums
from tests.sequential.values import as_int, as_str, get_at_path


def _row_position(row):
    return row.page.response_id, row.position, (*row.child_positions, -1)[0]


def _mean(numbers):
    return sum(numbers) / len(numbers) if numbers else None


def validation_errors(landed):
    for endpoint in (PRODUCTS, CHARGES, TICKERS):
        for model in endpoint.models:
            for row in landed.rows(endpoint, model):
                yield from (
                    (model.name, *_row_position(row), *error) for error in row.errors
                )


def validation_report(landed):
    for endpoint in catalog.LISTINGS:
        for model in endpoint.models:
            rows = landed.rows(endpoint, model)
            for name in model.columns:
                errors = [
                    (error, row.page.run[1])
                    for row in rows
                    for column, error in row.errors
                    if column == name
                ]
                error_counts = Counter(error for error, _ in errors)
                sources = {source for _, source in errors}
                nulls = sum(row.raw[name] is None for row in rows)
                yield model.name, name, len(rows), nulls, error_counts[
                    "missing"
                ], error_counts["type"], len(sources)


def first_validation_error(landed):
    for run in landed.runs(PRODUCTS):
        invalid_rows = [
            (name, row)
            for name in ("reviews", "products")
            for row in run.rows[name]
            if row.errors
        ]
        if invalid_rows:
            name, row = min(
                invalid_rows, key=lambda pair: (pair[1].page.request, pair[1].position)
            )
            errors = [f"{column}: {error}" for column, error in row.errors]
            yield run.source, run.at, name, row.page.request, *_row_position(row)[
                1:
            ], errors, len(invalid_rows)


def validate_max_length(landed):
    for page in landed.answers(INVOICES):
        for position, record in enumerate(page.records):
            if not isinstance(record, dict):
                continue
            if (code := as_str(record.get("code"))) is None:
                error = "missing" if record.get("code") is None else "type"
                yield page.response_id, position, None, None, error
            else:
                yield page.response_id, position, code, len(code), (
                    "too_long" if len(code) > 3 else None
                )


def validate_custom_rules(landed):
    for row in landed.valid_rows(PRODUCTS, REVIEW):
        rule_results = {
            "rating_range": 1 <= row.values["rating"] <= 5,
            "comment_not_blank": row.values["comment"].strip(" "),
            "email_has_at": "@" in row.values["reviewer_email"],
        }
        yield from (
            (*_row_position(row), rule, *row.key)
            for rule in rule_results
            if not rule_results[rule]
        )


def _iter_grain_audits(landed, *audit_targets):
    for endpoint, name in audit_targets:
        for run in landed.runs(endpoint):
            if run.scan.ok:
                keys = [row.key for row in run.rows[name]]
                nulls = sum(None in key for key in keys)
                distinct = len(set(keys) - {(None,)})
                yield name, run.source, run.at, len(keys), nulls, distinct, int(
                    distinct == len(keys)
                )


def audit_grain_composite(landed):
    return _iter_grain_audits(
        landed,
        (PRODUCTS, "reviews"),
        (WEATHER, "weather_hourly"),
        (INVOICES, "invoice_payments"),
    )


def audit_table_grains(landed):
    for name, keys in MERGE_SOURCE_KEYS.items():
        counts = Counter(
            tuple(row.values()) for row in landed.table(name, keys)
        ).values()
        duplicate_keys = sum(count > 1 for count in counts)
        yield name, sum(counts), len(counts), duplicate_keys, max(
            counts, default=0
        ), int(not duplicate_keys)


def duplicate_key_samples(landed):
    for run in landed.runs(PRODUCTS):
        counts = Counter(row.key for row in run.rows["reviews"] if not row.errors)
        duplicate_keys = sorted(
            (key for key in counts if counts[key] > 1),
            key=lambda key: (-counts[key], key),
        )
        for rank, key in enumerate(duplicate_keys[:5], 1):
            yield run.source, run.at, rank, *key, counts[key]


def audit_transaction_totals(landed):
    for run in landed.runs(catalog.TRANSACTIONS):
        if run.outcome in ("ok", "audit"):
            sums = item_sums(run.rows)
            totals = {
                row.values["id"]: row.values["total_cents"]
                for row in run.rows["transactions"]
            }
            mismatched_ids = [key for key in sums if sums[key] != totals[key]]
            counts = (len(sums), len(totals) - len(sums), len(mismatched_ids))
            yield run.source, run.at, *counts, min(mismatched_ids, default=None), int(
                run.ok
            )


def audit_scorecard(landed):
    for (run_at, source), pages in landed.pages_by_run(CHARGES).items():
        rows = [
            row.values
            for page in pages.values()
            for row in page.rows(CHARGE)
            if not row.errors
        ]
        scores = [row["outcome_risk_score"] for row in rows]
        checks = {
            "has_rows": len(rows),
            "refunds_within_amount": min(
                (r["amount_refunded"] <= r["amount"] for r in rows), default=None
            ),
            "captures_within_amount": min(
                (r["amount_captured"] <= r["amount"] for r in rows), default=None
            ),
            "live_share": _mean([row["livemode"] for row in rows]),
            "mean_risk_score": _mean([score for score in scores if score is not None]),
        }
        for name, value in checks.items():
            metric = None if value is None else float(value)
            yield source, run_at, name, metric, value != 0, 0 not in checks.values()


def compute_invoice_totals(run):
    """Yield the ID, total, line and payment counts, and billed and paid amounts for each invoice in a run."""
    lines = defaultdict(list)
    payments = defaultdict(list)
    for row in run.rows["invoice_lines"]:
        lines[row.key[0]].append(row.values["quantity"] * row.values["unit_price"])
    for row in run.rows["invoice_payments"]:
        payments[row.key[0]].append(row.values["txn_amount"])
    for row in run.rows["invoices"]:
        billed = lines[row.key[0]]
        paid = payments[row.key[0]]
        yield *row.key, row.values["total_amount"], len(billed), len(paid), sum(
            billed, 0.0
        ), sum(paid, 0.0)


def audit_invoice_payments(landed):
    for run in landed.runs(INVOICES):
        for totals in compute_invoice_totals(run) if run.ok else ():
            _, total, _, _, billed, paid = totals
            yield run.source, run.at, *totals, abs(total - billed) < 0.005, abs(
                paid - billed
            ) < 0.005


def audit_reported_totals(landed):
    for run in landed.runs(PRODUCTS):
        if run.scan.ok:
            totals = {
                as_int(get_at_path(page.body, ["total"])) for page in run.scan.pages
            } - {None}
            records = [record for page in run.scan.pages for record in page.records]
            distinct_ids = len(
                {as_int(get_at_path(record, ["id"])) for record in records} - {None}
            )
            comparison = (
                (max(totals) - distinct_ids, max(totals) == distinct_ids)
                if totals
                else (None, None)
            )
            yield run.source, run.at, max(totals, default=None), len(
                records
            ), distinct_ids, *comparison


def charge_totals_by_day(landed):
    daily_charges = defaultdict(list)
    for row in TargetTable(CHARGE).load(landed.runs(CHARGES)).rows.values():
        try:
            day = date(1970, 1, 1) + timedelta(days=row["created"] // 86400)
        except OverflowError:
            day = None
        daily_charges[row["currency"], day].append(row)
    for key, rows in daily_charges.items():
        columns = ("disputed", "amount", "amount_captured", "amount_refunded")
        sums = [sum(row[name] for row in rows) for name in columns]
        yield *key, len(rows), *sums, sums[2] - sums[3]


def forecast_error_by_lead(landed):
    runs = [run for run in landed.runs(WEATHER) if run.ok]
    observed = {
        row.key: row.values["current_temp"]
        for run in runs
        for row in run.rows["weather_current"]
    }
    errors_by_lead = defaultdict(list)
    for run in runs:
        run_at_micros = (
            int(run.at.replace(microsecond=0).timestamp()) * 10**6 + run.at.microsecond
        )
        for row in run.rows["weather_hourly"]:
            lead_hours = -(
                (run_at_micros - row.values["hourly_dt"] * 10**6) // (3600 * 10**6)
            )
            if lead_hours >= 1 and None not in (
                row.values["temp"],
                observed.get(row.key),
            ):
                errors_by_lead[lead_hours].append(
                    row.values["temp"] - observed[row.key]
                )
    for lead_hours, errors in errors_by_lead.items():
        yield lead_hours, len(errors), _mean(errors), _mean(list(map(abs, errors)))
