"""Expected results of the jobs that load a warehouse repeatedly or read from it."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from statistics import fmean

from shredline.catalog import PRODUCTS, TICKERS
from shredline.catalog.bookings import BOOKING, BOOKINGS, CLIENT_LOCATIONS
from shredline.catalog.geo import LOCATION
from shredline.catalog.quotes import TICKER
from shredline.catalog.shop import PRODUCT, REVIEW
from tests.sequential.loader import LandedTables, TargetTable
from tests.sequential.loads import ACTIONS
from tests.sequential.values import row_hash


def load_in_instalments(landed):
    def is_on_time(response):
        return response["landed_at"] < response["run_at"] + timedelta(hours=1)

    def is_in_first_batch(response):
        return is_on_time(response) and response["landed_at"] < datetime(
            2025, 2, 1, tzinfo=UTC
        )

    for batch_num, is_visible in enumerate([is_in_first_batch, is_on_time, bool], 1):
        runs = LandedTables(landed.folder, is_visible).runs(PRODUCTS)
        review_counts = Counter(
            product_id for product_id, _ in TargetTable(REVIEW).load(runs).rows
        )
        yield from (
            (batch_num, *row, review_counts[row[0]])
            for row in TargetTable(PRODUCT).load(runs).tuples()
        )


def query_published_tables(landed):
    runs = landed.runs(PRODUCTS)
    ratings_by_product = defaultdict(list)
    products_by_category = defaultdict(list)
    for review in TargetTable(REVIEW).load(runs).rows.values():
        ratings_by_product[review["product_id"]].append(review["rating"])
    for product in TargetTable(PRODUCT).load(runs).rows.values():
        products_by_category[product["category"]].append(product)
    for category, products in products_by_category.items():
        ratings = [
            rating
            for product in products
            for rating in ratings_by_product[product["id"]]
        ]
        updated = sum(product["etl_updated_at"] is not None for product in products)
        unreviewed = sum(not ratings_by_product[product["id"]] for product in products)
        yield category, len(products), updated, unreviewed, len(ratings), (
            fmean(ratings) if ratings else None
        )


def audit_against_production(landed):
    target_rows = TargetTable(TICKER, landed.table("published_tickers")).rows
    for run in landed.runs(TICKERS):
        matched = [
            (row.values, target_rows[row.key])
            for row in run.rows["tickers"]
            if row.key in target_rows
        ]
        if not (run.ok and matched):
            yield run.source, run.at, "audit" if run.ok else run.outcome, None, None, 0
            continue
        timestamps = [
            (staged["last_updated_utc"], existing["last_updated_utc"])
            for staged, existing in matched
        ]
        not_older = int(
            not any(
                staged and existing and staged < existing
                for staged, existing in timestamps
            )
        )
        unchanged = sum(
            row_hash(staged) == existing["etl_row_hash"] for staged, existing in matched
        ) / len(matched)
        passed = bool(not_older and unchanged)
        yield run.source, run.at, (
            "ok" if passed else "audit"
        ), not_older, unchanged, run.rows_published * passed


def _booking_runs(landed):
    def has_no_overpayments(rows):
        return all(
            row.values["paid_cents"] <= row.values["price_cents"]
            for row in rows["bookings"]
        )

    return landed.resumed_runs(BOOKINGS, has_no_overpayments, from_stored=False)


def load_audited_incremental(landed):
    target = TargetTable(BOOKING)
    for run in _booking_runs(landed):
        actions = target.apply(run) if run.ok else Counter()
        yield run.source, run.at, run.mark_before, run.outcome, *(
            actions[name] for name in ACTIONS
        ), run.mark_after


def load_list_then_lookups(landed):
    bookings = TargetTable(BOOKING).load(_booking_runs(landed)).rows.values()
    inputs = [
        {"run_at": run_at, "source_name": source, "ip": booking["client_ip"]}
        for run_at, source in landed.pages_by_run(CLIENT_LOCATIONS)
        for booking in bookings
        if booking["account"] == source and booking["etl_created_at"] <= run_at
    ]
    return (
        TargetTable(LOCATION)
        .load(landed.lookup_runs(CLIENT_LOCATIONS, inputs))
        .tuples()
    )
