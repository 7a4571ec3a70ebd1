"""Expected results of the load, merge and watermark jobs."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime

from shredline import catalog
from shredline.catalog import (
    CHARGES,
    INVOICES,
    PRODUCTS,
    TICKERS,
    WEATHER,
    billing,
    geo,
    weather,
)
from shredline.catalog.payments import CHARGE
from shredline.catalog.quotes import TICKER
from shredline.catalog.shop import PRODUCT, REVIEW
from tests.sequential.loader import Run, Scan, TargetTable
from tests.sequential.values import as_int, get_at_path, row_hash

ACTIONS = ("inserted", "updated", "unchanged")


def _final_table(endpoint, model=None):
    return (
        lambda landed: TargetTable(model or endpoint.models[0])
        .load(landed.runs(endpoint))
        .tuples()
    )


load_characters = _final_table(catalog.CHARACTERS)
load_products = _final_table(PRODUCTS)
load_product_reviews = _final_table(PRODUCTS, REVIEW)
load_charges = _final_table(CHARGES)
load_weather_current = _final_table(WEATHER, weather.CURRENT)
load_weather_minutely = _final_table(WEATHER, weather.MINUTELY)
load_weather_hourly = _final_table(WEATHER, weather.HOURLY)
load_weather_daily = _final_table(WEATHER, weather.DAILY)
load_transactions = _final_table(catalog.TRANSACTIONS, billing.TRANSACTION_ITEM)
load_invoices = _final_table(INVOICES, billing.INVOICE_PAYMENT)
rebuild_tickers = _final_table(TICKERS)
load_decimals_and_dates = _final_table(
    replace(INVOICES, models=[billing.EXACT_INVOICE])
)


def load_with_custom_paging(landed):
    for key, pages in landed.pages_by_run(PRODUCTS).items():
        total = (
            as_int(get_at_path(pages[0].body, ["total"]))
            if 0 in pages and pages[0].readable
            else None
        )
        total = None if total is None or total < 0 else total
        offsets = range(0, total or 0, 10)
        complete = total is not None and all(
            offset in pages and pages[offset].state == "filled" for offset in offsets
        )
        run = Run(
            key,
            pages,
            PRODUCTS,
            Scan(complete, [pages[offset] for offset in offsets] if complete else []),
        )
        yield run.source, run.at, total, run.outcome, run.rows_published


def load_lookups_by_path(landed):
    return (
        TargetTable(geo.LOCATION)
        .load(landed.lookup_runs(catalog.LOOKUPS_BY_PATH))
        .tuples()
    )


def load_lookups_by_params(landed):
    return (
        TargetTable(geo.LOCATION)
        .load(landed.lookup_runs(catalog.LOOKUPS_BY_PARAMS))
        .tuples()
    )


def load_charges_evolving(landed):
    return (
        TargetTable(CHARGE, landed.table("published_charges"))
        .load(landed.runs(CHARGES))
        .tuples("invoice_ref")
    )


def _resumed_tickers(landed):
    return TargetTable(TICKER, landed.table("published_tickers")).load(
        landed.resumed_runs(TICKERS)
    )


def load_tickers(landed):
    return _resumed_tickers(landed).tuples()


def restart_before_commit(landed):
    return [
        (
            *key,
            row["name"],
            row["etl_row_hash"].hex(),
            row["etl_created_at"],
            row["etl_updated_at"],
        )
        for key, row in _resumed_tickers(landed).rows.items()
    ]


def restart_between_tables(landed):
    runs = landed.runs(INVOICES)
    invoices = TargetTable(billing.INVOICE).load(runs).rows
    lines = TargetTable(billing.INVOICE_LINE).load(runs).tuples()
    return [
        (*line, *map(invoices[line[:1]].get, ("customer_name", "etl_updated_at")))
        for line in lines
    ]


def load_all_sources(landed):
    for service in catalog.SCHEDULED.services:
        for endpoint in service.endpoints:
            for run in (
                landed.resumed_runs(endpoint)
                if endpoint.incremental
                else landed.runs(endpoint)
            ):
                yield endpoint.name, run.source, run.at, run.outcome, run.rows_published


def load_one_source(landed):
    for endpoint in billing.SERVICE.endpoints:
        runs = [run for run in landed.runs(endpoint) if run.source == "billing-main"]
        accepted = sum(run.ok for run in runs)
        for model in endpoint.models:
            rows = TargetTable(model).load(runs).tuples()
            updated = sum(row[-1] is not None for row in rows)
            yield model.name, endpoint.name, accepted, len(runs) - accepted, len(
                rows
            ), updated


def _iter_run_watermarks(landed, endpoint):
    for run in landed.resumed_runs(endpoint):
        rows_published = len(run.rows[endpoint.name]) * run.ok
        yield run.source, run.at, run.mark_before, run.outcome, rows_published, run.mark_after


def load_products_incremental(landed):
    return _iter_run_watermarks(landed, PRODUCTS)


def load_charges_incremental(landed):
    return _iter_run_watermarks(landed, CHARGES)


def commit_ticker_watermarks(landed):
    watermarks = {
        (row["source_name"], row["endpoint_name"]): row
        for row in landed.table("api_watermark")
    }
    for run in landed.resumed_runs(TICKERS):
        key, high_watermark = (run.source, "tickers"), run.scan.high_water
        if high_watermark and key not in watermarks:
            watermarks[key] = {"watermark_committed": None, "etl_created_at": run.at}
        if key in watermarks:
            watermarks[key]["watermark_staged"] = high_watermark
        if high_watermark and run.ok:
            watermarks[key]["watermark_committed"] = high_watermark
    columns = ("watermark_committed", "watermark_staged", "etl_created_at")
    return [(*key, *map(row.get, columns)) for key, row in watermarks.items()]


def resume_points(landed):
    watermarks = {
        (row["source_name"], row["endpoint_name"]): row
        for row in landed.table("api_watermark")
    }
    runs = defaultdict(list)
    for endpoint in (PRODUCTS, CHARGES, TICKERS):
        for run_at, source in landed.pages_by_run(endpoint):
            runs[source, endpoint.name].append(run_at)
    for key in watermarks.keys() | runs.keys():
        committed = watermarks.get(key, {}).get("watermark_committed") or None
        staged = watermarks.get(key, {}).get("watermark_staged") or None
        yield *key, committed, staged not in (None, committed), len(runs[key]), max(
            runs[key], default=None
        )


def high_water_marks(landed):
    for endpoint in (PRODUCTS, CHARGES, TICKERS):
        for run in landed.runs(endpoint):
            yield endpoint.name, run.source, run.at, run.scan.ok, run.scan.high_water


def stage_lifecycle(landed):
    for run in landed.runs(PRODUCTS):
        for name, rows in run.rows.items():
            rows_staged = 0 if run.outcome in ("read", "invalid") else len(rows)
            yield run.source, run.at, f"stage_{name}", (
                "retired" if run.ok else "kept"
            ), rows_staged


def kept_stage_conflicts(landed):
    for run in landed.runs(PRODUCTS):
        for name, rows in run.rows.items() if run.outcome == "grain" else ():
            hashes_by_key = defaultdict(list)
            for row in rows:
                hashes_by_key[row.key].append(row_hash(row.values))
            if duplicates := [
                set(hashes) for hashes in hashes_by_key.values() if len(hashes) > 1
            ]:
                yield name, run.at, run.source, len(duplicates), sum(
                    len(hashes) > 1 for hashes in duplicates
                )


def load_with_quarantine(landed):
    runs = [run for run in landed.runs(PRODUCTS) if run.scan.ok]
    for model in PRODUCTS.models:
        target = TargetTable(model)
        for run in runs:
            rows = run.rows[model.name]
            key_counts = Counter(row.key for row in rows if not row.errors)
            outcomes = Counter(
                (
                    "invalid"
                    if row.errors
                    else (
                        "repeated"
                        if key_counts[row.key] > 1
                        else target.upsert(row, run.at)
                    )
                )
                for row in rows
            )
            counts = (
                outcomes[outcome] for outcome in ("invalid", "repeated", *ACTIONS)
            )
            yield run.source, run.at, model.name, len(rows), *counts


def merge_latest_snapshot(landed):
    rows = landed.valid_rows(TICKERS, TICKER)
    rows.sort(key=lambda row: (row.page.run, row.page.response_id, row.position))
    target = TargetTable(TICKER, landed.table("published_tickers"))
    now = datetime(2025, 3, 15, tzinfo=UTC)
    actions = {
        key: target.upsert(row, now)
        for key, row in {row.key: row for row in rows}.items()
    }
    return [(*row, actions.get(row[:2], "untouched")) for row in target.tuples()]


def merge_action_counts(landed):
    accepted_runs = [run for run in landed.runs(WEATHER) if run.ok]
    for model in WEATHER.models:
        target = TargetTable(model)
        for run in accepted_runs:
            actions = target.apply(run)
            yield run.source, run.at, model.name, *(
                actions[action] for action in ACTIONS
            )


def _product_versions(landed):
    target = TargetTable(PRODUCT)
    versions = defaultdict(list)
    for run in landed.runs(PRODUCTS):
        for row in run.rows["products"] * run.ok:
            if target.upsert(row, run.at) != "unchanged":
                versions[row.values["id"]].append((run, row.values))
    return versions


def merge_change_feed(landed):
    for key, versions in _product_versions(landed).items():
        previous_prices = [None, *(values["price"] for _, values in versions)]
        replaced_at = [*(run.at for run, _ in versions[1:]), None]
        for index, (run, values) in enumerate(versions):
            change = (
                key,
                index + 1,
                "update" if index else "insert",
                run.source,
                run.at,
            )
            yield *change, values["price"], values["stock"], previous_prices[
                index
            ], replaced_at[index]


def merge_changed_columns(landed):
    updates = [
        (
            key,
            [
                name
                for name in new
                if row_hash({name: old[name]}) != row_hash({name: new[name]})
            ],
        )
        for key, versions in _product_versions(landed).items()
        for (_, old), (_, new) in zip(versions, versions[1:])
    ]
    for name in PRODUCT.columns[1:]:
        keys = [key for key, changed in updates if name in changed]
        yield name, len(keys), sum(changed == [name] for _, changed in updates), len(
            set(keys)
        )


def stale_target_rows(landed):
    source_keys = {row.key for row in landed.rows(TICKERS, TICKER)}
    for key, row in TargetTable(TICKER, landed.table("published_tickers")).rows.items():
        if key not in source_keys:
            yield *key, row["name"], row["active"], row["etl_updated_at"] or row[
                "etl_created_at"
            ]


def stale_child_rows(landed):
    products, reviews = {}, {}
    for run in landed.runs(PRODUCTS):
        products |= {row.key: run for row in run.rows["products"] * run.ok}
        reviews |= {
            row.key: (run, row.values["rating"]) for row in run.rows["reviews"] * run.ok
        }
    for key, (run, rating) in reviews.items():
        if products[key[:1]] is not run:
            yield *key, rating, run.at, products[key[:1]].at


def verify_stored_hashes(landed):
    for row in landed.table("published_tickers"):
        computed_hash = row_hash({name: row[name] for name in TICKER.columns})
        if computed_hash != row["etl_row_hash"]:
            yield row["ticker"], row["market"], row[
                "etl_row_hash"
            ].hex(), computed_hash.hex()


def evolve_target_schema(landed):
    target_rows = landed.table("published_charges")
    columns = {
        c.name: (c.spark_type, "kept" if c.name in target_rows[0] else "added")
        for c in CHARGE.fields
    }
    columns["invoice_ref"] = ("string", "retired")
    columns["etl_row_hash"] = ("binary", "etl")
    columns["etl_created_at"] = columns["etl_updated_at"] = ("timestamp", "etl")
    for name, description in columns.items():
        yield name, *description, len(target_rows), sum(
            row.get(name) is not None for row in target_rows
        )
