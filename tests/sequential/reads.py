"""Expected results of the scan, lookup, schema discovery and JSON shredding jobs."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

from shredline import catalog
from shredline.catalog import CHARGES, INVOICES, PRODUCTS, TICKERS, WEATHER, geo
from shredline.catalog.payments import CHARGE
from shredline.plans.paths import WILDCARD, format_path
from tests.sequential.loader import Page, lookup_url, scan_chain
from tests.sequential.values import (
    ABSENT,
    PARSERS,
    as_int,
    as_list,
    as_str,
    get_at_path,
    hash_text,
    json_type,
    parse,
    row_hash,
)

PAGED_ENDPOINTS = (PRODUCTS, CHARGES, TICKERS)
SCALAR_TYPES = ("boolean", "number", "string")


def _iter_records(landed, endpoint):
    for page in landed.answers(endpoint):
        for position, record in enumerate(page.records):
            yield page, position, record


def _response_key(endpoint, page):
    return endpoint.name, page.response_id, page.run[1], page.run[0]


def _text(request):
    return None if request is None else str(request)


def page_answers(landed):
    for endpoint in PAGED_ENDPOINTS:
        for page in landed.answers(endpoint):
            summary = (
                page.state,
                len(page.records) if page.readable else None,
                page.link,
            )
            yield *_response_key(endpoint, page), _text(
                page.request
            ), page.attempts, page.status, *summary


def scan_offset_pages(landed):
    for run in landed.runs(PRODUCTS):
        for page in run.scan.pages:
            for position, record in enumerate(page.records):
                yield run.source, run.at, page.request, position, as_int(
                    get_at_path(record, ["id"])
                )


def scan_cursor_chain(landed):
    for run in landed.runs(CHARGES):
        for page_num, request in enumerate(run.scan.requests):
            record_count = (
                len(run.pages[request].records) if request in run.pages else 0
            )
            yield run.source, run.at, page_num, request, record_count, run.scan.ending


def scan_next_url_chain(landed):
    for run in landed.runs(TICKERS):
        records = [
            (page_num, record)
            for page_num, page in enumerate(run.scan.pages)
            for record in page.records
        ]
        for index, (page_num, record) in enumerate(records):
            yield run.source, run.at, index, page_num, *(
                as_str(get_at_path(record, [k])) for k in ("ticker", "market")
            )


def scan_chain_resume(landed):
    for endpoint in (CHARGES, TICKERS):
        watermarks = landed.marks(endpoint)
        paging = replace(endpoint.paging, resume="reread")
        for (run_at, source), pages in landed.pages_by_run(endpoint).items():
            scanned_pages = (
                scan_chain(pages, paging, watermarks[source]).pages
                if watermarks.get(source)
                else []
            )
            for page_num, page in enumerate(scanned_pages):
                yield endpoint.name, source, run_at, page_num, page.request, len(
                    page.records
                ), page_num == 0


def unreached_pages(landed):
    for endpoint in PAGED_ENDPOINTS:
        for run in landed.runs(endpoint):
            for page in set(run.pages.values()) - set(run.scan.pages):
                if run.scan.ok and page.state == "filled":
                    yield *_response_key(endpoint, page), _text(page.request), len(
                        page.records
                    )


def unreadable_responses(landed):
    for endpoint in catalog.LISTINGS:
        for page in landed.answers(endpoint):
            if page.state == "broken" if endpoint.is_paged else not page.readable:
                if page.succeeded:
                    reason = "malformed" if page.body is ABSENT else "no_entrypoint"
                else:
                    reason = "timeout" if page.status is None else "status"
                retriable = page.status in (None, 104, 408, 429, 500, 502, 503, 504)
                yield *_response_key(
                    endpoint, page
                ), page.status, reason, retriable, page.attempts


def retry_recovery(landed):
    for endpoint in catalog.LISTINGS:
        attempts = [Page(row, endpoint) for row in landed.responses(endpoint)]
        failed = {
            page
            for page in attempts
            if (page.state == "broken" if endpoint.is_paged else not page.readable)
        }
        last_attempts = {(page.run, page.request): page for page in attempts}
        for status in {page.status for page in failed}:
            outcomes = {
                page: last_attempts[page.run, page.request]
                for page in failed
                if page.status == status
            }
            final_pages = set(outcomes.values())
            retried = {last for page, last in outcomes.items() if last is not page}
            yield endpoint.name, status, len(outcomes), len(final_pages), len(
                retried
            ), len(final_pages - failed)


def landing_delays(landed):
    for endpoint in catalog.LISTINGS:
        window_hours = defaultdict(lambda: 1)
        for row in landed.responses(endpoint):
            run = (row["run_at"], row["source_name"])
            while row["landed_at"] > row["run_at"] + timedelta(hours=window_hours[run]):
                window_hours[run] *= 2
        for exponent in range(max(window_hours.values()).bit_length()):
            yield endpoint.name, 2**exponent, sum(
                hours <= 2**exponent for hours in window_hours.values()
            )


def lookup_request_urls(landed):
    inputs = [row for row in landed.table("lookup_inputs") if row["ip"] is not None]
    for (ip, site), row_count in Counter(
        (row["ip"], row["site"] or "") for row in inputs
    ).items():
        yield ip, site, lookup_url(geo.PATH_PAGING, ip=ip), lookup_url(
            geo.PARAMS_PAGING, ip=ip, site=site
        ), row_count


def lookup_enrich_inputs(landed):
    responses = {
        (*page.run, page.request): page
        for page in landed.answers(catalog.LOOKUPS_BY_PATH)
    }
    for row in landed.table("lookup_inputs"):
        page = responses.get(
            (
                row["run_at"],
                row["source_name"],
                lookup_url(geo.PATH_PAGING, ip=row["ip"]),
            )
        )
        location = {}
        if row["ip"] is None:
            state = "no_ip"
        elif page is None or not page.readable:
            state = "unreadable" if page else "unanswered"
        else:
            location = next(
                (
                    parsed.values
                    for parsed in page.rows(geo.LOCATION)
                    if not parsed.errors
                ),
                {},
            )
            state = "found" if location else "invalid"
        yield row["input_id"], row["ip"], state, *map(
            location.get, ("id", "country", "city")
        )


def lookup_unmatched_requests(landed):
    responses = landed.answers(catalog.LOOKUPS_BY_PATH)
    attempts = {(*page.run[::-1], page.request): page.attempts for page in responses}
    expected = Counter(
        (row["source_name"], row["run_at"], lookup_url(paging, ip=row["ip"]))
        for row in landed.table("lookup_inputs")
        for paging in (geo.PATH_PAGING, geo.PARAMS_PAGING)
        if row["ip"] is not None
    )
    for key in attempts.keys() ^ expected.keys():
        yield *key, "unanswered" if key in expected else "unrequested", expected[
            key
        ], attempts.get(key, 0)


def _walk(value, steps=()):
    yield steps, json_type(value)
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _walk(member, (*steps, key))
    elif isinstance(value, list):
        for element in value:
            yield from _walk(element, (*steps, WILDCARD))


def json_path_map(landed):
    for endpoint in (PRODUCTS, CHARGES, WEATHER):
        value_counts, record_counts = Counter(), Counter()
        for _, _, record in _iter_records(landed, endpoint):
            path_types = [
                (format_path(steps), type_name) for steps, type_name in _walk(record)
            ]
            value_counts.update(path_types)
            record_counts.update(set(path_types))
        yield from (
            (endpoint.name, *key, value_counts[key], record_counts[key])
            for key in value_counts
        )


def unmapped_paths(landed):
    for endpoint in (PRODUCTS, CHARGES, INVOICES):
        mapped_paths = {
            column.steps for model in endpoint.models for column in model.fields
        }
        runs_by_path = defaultdict(list)
        for page, _, record in _iter_records(landed, endpoint):
            for steps, type_name in _walk(record) if isinstance(record, dict) else ():
                if type_name in SCALAR_TYPES and not any(
                    steps[: n + 1] in mapped_paths for n in range(len(steps))
                ):
                    runs_by_path[format_path(steps)].append(page.run)
        for path, occurrences in runs_by_path.items():
            run_times, sources = zip(*occurrences)
            yield endpoint.name, path, len(occurrences), len(set(sources)), min(
                run_times
            ), max(run_times)


def _to_snake_case(key):
    def starts_word(i):
        follows_lower_or_digit = re.fullmatch("[a-z0-9]", key[i - 1])
        return (
            i
            and "A" <= key[i] <= "Z"
            and (follows_lower_or_digit or "a" <= key[i + 1 : i + 2] <= "z")
        )

    return "".join(
        f"_{char}" if starts_word(i) else char for i, char in enumerate(key)
    ).lower()


def suggest_model_columns(landed):
    records = [
        record
        for _, _, record in _iter_records(landed, PRODUCTS)
        if isinstance(record, dict)
    ]
    type_counts_by_path = defaultdict(Counter)
    for record in records:
        for steps, type_name in _walk(record):
            if type_name in SCALAR_TYPES and WILDCARD not in steps:
                type_counts_by_path[steps][type_name] += 1
    for steps, type_counts in type_counts_by_path.items():
        name = "_".join(map(_to_snake_case, steps))
        most_common_type = max(SCALAR_TYPES, key=type_counts.__getitem__)
        yield format_path(steps), name, most_common_type, type_counts.total() < len(
            records
        ), type_counts.total()


def coerce_values(landed):
    field_names = ("price stock", "amount paid", "active cik last_updated_utc")
    for endpoint, fields in zip(PAGED_ENDPOINTS, field_names):
        for page, position, record in _iter_records(landed, endpoint):
            for name in fields.split():
                if (value := get_at_path(record, [name])) is not None:
                    coerced = (
                        PARSERS[type_name](value)
                        for type_name in ("int", "float", "str", "bool", "time")
                    )
                    yield endpoint.name, page.response_id, position, name, json_type(
                        value
                    ), *coerced


def shred_object_anchor(landed):
    for page, position, record in _iter_records(landed, CHARGES):
        if isinstance(
            card := get_at_path(record, ["payment_method_details", "card"]), dict
        ):
            str_values = (
                as_str(card.get(name))
                for name in ("brand", "last4", "network", "country", "funding")
            )
            int_values = (as_int(card.get(name)) for name in ("exp_month", "exp_year"))
            yield page.response_id, position, *str_values, *int_values


def shred_scalar_lists(landed):
    for page, position, record in _iter_records(landed, INVOICES):
        lines = get_at_path(record, ["invoice_line_items"])
        for line_index, line in enumerate(lines if isinstance(lines, list) else []):
            if isinstance(line, dict):
                invoice_id = as_int(record.get("invoice_id"))
                yield page.response_id, position, line_index, invoice_id, as_list(
                    line.get("labels")
                )


def shred_event_props(landed):
    for event in landed.table("events", ["event_id", "props"]):
        props = parse(event["props"])
        raw = get_at_path(props, ["k"])
        error = "malformed" if props is ABSENT else "missing" if raw is None else "type"
        yield event["event_id"], as_int(raw), error if as_int(raw) is None else None


def row_hashes(landed):
    for row in landed.valid_rows(CHARGES, CHARGE):
        input_and_hash = (hash_text(row.values), row_hash(row.values).hex())
        yield row.page.response_id, row.position, row.values["id"], *input_and_hash


def convert_before_stage(landed):
    for row in landed.valid_rows(CHARGES, CHARGE):
        currency = row.values["currency"].encode().lower().decode()
        email = row.values["receipt_email"]
        converted = (
            currency,
            email and email.strip(" ").encode().lower().decode(),
            None,
        )
        yield row.page.response_id, row.position, row.values[
            "id"
        ], *converted, row_hash(row.values).hex()
