"""Sequential reference implementation of retry deduplication, pagination, record flattening and upserts."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import count
from urllib.parse import urlencode

import pyarrow.parquet as pq

from shredline.plans import CursorPaging, LookupPaging, OffsetPaging
from shredline.plans.paths import WILDCARD, parse_body_path
from tests.sequential.values import ABSENT, PARSERS, get_at_path, parse, row_hash


@dataclass
class Row:
    """A parsed model row and its position in the source page."""

    page: "Page"
    position: int
    child_positions: tuple
    raw: dict
    values: dict
    errors: list
    key: tuple


class Page:
    """A landed API response parsed as one page of an endpoint."""

    def __init__(self, response, endpoint, attempts=1):
        self.run = (response["run_at"], response["source_name"])
        self.response_id = response["response_id"]
        self.request = response.get(endpoint.landing.request_column)
        self.status = response["http_status"]
        self.text = response["body"]
        self.attempts = attempts
        self.succeeded = self.status is not None and 200 <= self.status <= 299
        self.body = parse(self.text) if self.succeeded else ABSENT
        entry = get_at_path(self.body, parse_body_path(endpoint.entrypoint), ABSENT)
        self.readable = entry is not ABSENT
        is_record_list = isinstance(entry, list) and not isinstance(
            endpoint.paging, LookupPaging
        )
        self.records = entry if is_record_list else [entry] * self.readable
        if (
            self.status == 400
            or self.body in ({}, [], None)
            or self.readable
            and not self.records
        ):
            self.state = "blank"
        else:
            self.state = "filled" if self.readable else "broken"
        self.link = None
        if self.readable and hasattr(endpoint.paging, "link_path"):
            link = get_at_path(self.body, parse_body_path(endpoint.paging.link_path))
            if (
                type(link) is str
                or type(link) is int
                and isinstance(endpoint.paging, CursorPaging)
            ):
                self.link = str(link) or None

    def rows(self, model, first_position=0):
        parsed_rows = []
        for position, record in list(enumerate(self.records))[first_position:]:
            for indices in _find_anchor_indices(record, model.anchor_steps):
                raw = {
                    column.name: get_at_path(
                        record, _resolve_wildcards(column.steps, indices)
                    )
                    for column in model.fields
                }
                values = {
                    column.name: PARSERS[column.type](raw[column.name])
                    for column in model.fields
                }
                errors = sorted(
                    (column.name, "missing" if raw[column.name] is None else "type")
                    for column in model.fields
                    if values[column.name] is None
                    and not (column.optional and raw[column.name] is None)
                )
                key = tuple(values[name] for name in model.keys)
                parsed_rows.append(
                    Row(self, position, indices, raw, values, errors, key)
                )
        return parsed_rows


def _resolve_wildcards(steps, indices):
    remaining = iter(indices)
    return [next(remaining) if step is WILDCARD else step for step in steps]


def _find_anchor_indices(value, steps):
    if not steps:
        return [()] if isinstance(value, dict) else []
    if steps[0] is not WILDCARD:
        return _find_anchor_indices(get_at_path(value, steps[:1]), steps[1:])
    elements = enumerate(value) if isinstance(value, list) else []
    return [
        (index, *rest)
        for index, element in elements
        for rest in _find_anchor_indices(element, steps[1:])
    ]


@dataclass
class Scan:
    """The result of paginating through one run's responses."""

    ok: bool
    pages: list = field(default_factory=list)
    high_water: str | None = None
    start: int | None = None
    requests: list = field(default_factory=list)
    ending: str | None = None


def scan_offsets(pages, paging, mark=None):
    if mark is not None and not re.fullmatch("[0-9]{1,18}", mark):
        return Scan(False)
    start = paging.start_offset if mark is None else int(mark)
    scanned_pages = []
    for block_start in count(
        start - (start - paging.start_offset) % paging.page_size * paging.aligned,
        paging.block_size,
    ):
        offsets = range(block_start, block_start + paging.block_size, paging.page_size)
        block = [
            pages[offset]
            for offset in offsets
            if offset in pages and pages[offset].state != "blank"
        ]
        if any(page.state == "broken" for page in block):
            return Scan(False)
        scanned_pages += block
        if not block or any(len(page.records) < paging.page_size for page in block):
            end_offset = max(
                [start, *(page.request + len(page.records) for page in scanned_pages)]
            )
            return Scan(True, scanned_pages, str(end_offset), start)


def scan_chain(pages, paging, mark=None):
    request = mark or paging.first
    is_cursor = isinstance(paging, CursorPaging)
    if mark and paging.resume == "skip":
        if mark in pages and pages[mark].state == "broken":
            return Scan(False)
        if mark not in pages or pages[mark].link is None:
            return Scan(
                True, high_water=mark if is_cursor and mark != paging.first else None
            )
        request = pages[mark].link
    visited, scanned_pages, stop_reason = {}, [], None
    while stop_reason is None:
        visited[request] = None
        page = pages.get(request)
        if page is None or page.state != "filled":
            stop_reason = page.state if page else "blank"
        else:
            scanned_pages.append(page)
            stop_reason = (
                "no_link"
                if page.link is None
                else "loop" if page.link in visited else None
            )
            request = request if stop_reason else page.link
    if stop_reason in ("broken", "loop"):
        return Scan(False, requests=list(visited), ending=stop_reason)
    has_watermark = request != paging.first if is_cursor else stop_reason == "no_link"
    return Scan(
        True,
        scanned_pages,
        request if has_watermark else None,
        requests=list(visited),
        ending=stop_reason,
    )


def scan(pages, endpoint, mark=None):
    if not endpoint.is_paged:
        [page] = pages.values()
        return Scan(page.readable, [page] * page.readable)
    scanner = scan_offsets if isinstance(endpoint.paging, OffsetPaging) else scan_chain
    return scanner(pages, endpoint.paging, mark)


def items_add_up(rows):
    """Check that line items exist and sum to their transaction totals. Runs of other endpoints always pass."""
    if "transaction_items" not in rows:
        return True
    sums = item_sums(rows)
    totals = {
        row.values["id"]: row.values["total_cents"] for row in rows["transactions"]
    }
    return bool(sums) and all(totals[key] == cents for key, cents in sums.items())


def item_sums(rows):
    sums = defaultdict(int)
    for item in rows["transaction_items"]:
        sums[item.values["transaction_id"]] += item.values["unit_price_cents"]
    return sums


class Run:
    """A scanned run with its parsed rows and validation outcome."""

    def __init__(self, key, pages, endpoint, scan_result, audit=items_add_up):
        self.at, self.source = key
        self.pages, self.scan = pages, scan_result
        self.mark_before = self.mark_after = None
        self.rows = {model.name: [] for model in endpoint.models}
        for page in scan_result.pages:
            first_position = (
                0
                if scan_result.start is None
                else max(scan_result.start - page.request, 0)
            )
            for model in endpoint.models:
                self.rows[model.name] += page.rows(model, first_position)
        if not scan_result.ok:
            self.outcome = "read"
        elif any(row.errors for rows in self.rows.values() for row in rows):
            self.outcome = "invalid"
        elif any(
            len({row.key for row in rows}) < len(rows) for rows in self.rows.values()
        ):
            self.outcome = "grain"
        else:
            self.outcome = "ok" if audit(self.rows) else "audit"
        self.ok = self.outcome == "ok"
        self.rows_published = sum(map(len, self.rows.values())) * self.ok


class TargetTable:
    """An in-memory version of a production table that upserts rows by key."""

    def __init__(self, model, existing_rows=()):
        self.model = model
        self.rows = {
            tuple(row[name] for name in model.keys): dict(row) for row in existing_rows
        }

    def upsert(self, row, now):
        incoming = {**row.values, "etl_row_hash": row_hash(row.values)}
        existing = self.rows.get(row.key)
        if existing is None:
            self.rows[row.key] = incoming | {
                "etl_created_at": now,
                "etl_updated_at": None,
            }
            return "inserted"
        if existing["etl_row_hash"] == incoming["etl_row_hash"]:
            return "unchanged"
        self.rows[row.key] = existing | incoming | {"etl_updated_at": now}
        return "updated"

    def apply(self, run):
        return Counter(self.upsert(row, run.at) for row in run.rows[self.model.name])

    def load(self, runs):
        for run in runs:
            if run.ok:
                self.apply(run)
        return self

    def tuples(self, *extra_columns):
        names = [
            *self.model.columns,
            *extra_columns,
            "etl_created_at",
            "etl_updated_at",
        ]
        return [tuple(map(row.get, names)) for row in self.rows.values()]


def lookup_url(paging, **params):
    return (
        paging.url.format(**params)
        if paging.value_in == "path"
        else f"{paging.url}?{urlencode(params)}"
    )


class LandedTables:
    """A reader for a folder of landed tables, with an optional filter on responses."""

    def __init__(self, folder, response_filter=lambda response: True):
        self.folder = folder
        self._visible = response_filter

    def table(self, name, columns=None):
        return pq.read_table(
            f"{self.folder}/{name}.parquet", columns=columns
        ).to_pylist()

    def responses(self, endpoint):
        """Return the endpoint's responses, including retries, deduplicated by ``response_id`` and oldest first."""
        rows = {
            row["response_id"]: row
            for row in filter(self._visible, self.table(endpoint.landing.table))
        }
        ordered = (rows[response_id] for response_id in sorted(rows))
        return [
            row
            for row in ordered
            if row.get("endpoint_name") == endpoint.landing.endpoint_name
        ]

    def answers(self, endpoint):
        attempts = defaultdict(list)
        for row in self.responses(endpoint):
            attempts[
                row["run_at"],
                row["source_name"],
                row.get(endpoint.landing.request_column),
            ].append(row)
        return [Page(rows[-1], endpoint, len(rows)) for rows in attempts.values()]

    def rows(self, endpoint, model):
        return [row for page in self.answers(endpoint) for row in page.rows(model)]

    def valid_rows(self, endpoint, model):
        return [row for row in self.rows(endpoint, model) if not row.errors]

    def pages_by_run(self, endpoint):
        runs = defaultdict(dict)
        for page in self.answers(endpoint):
            runs[page.run][page.request] = page
        return {run: runs[run] for run in sorted(runs)}

    def marks(self, endpoint):
        rows = (
            row
            for row in self.table("api_watermark")
            if row["endpoint_name"] == endpoint.name
        )
        return {row["source_name"]: row["watermark_committed"] or None for row in rows}

    def runs(self, endpoint):
        """Return all runs in order, each scanned from the start without a watermark."""
        by_run = self.pages_by_run(endpoint)
        return [
            Run(key, pages, endpoint, scan(pages, endpoint))
            for key, pages in by_run.items()
        ]

    def resumed_runs(self, endpoint, audit=items_add_up, from_stored=True):
        """Return all runs in order, each resumed from the watermark committed by its source's earlier runs."""
        watermarks = self.marks(endpoint) if from_stored else {}
        runs = []
        for key, pages in self.pages_by_run(endpoint).items():
            watermark = watermarks.get(key[1])
            run = Run(key, pages, endpoint, scan(pages, endpoint, watermark), audit)
            run.mark_before = watermark
            run.mark_after = watermarks[run.source] = (
                run.ok and run.scan.high_water or watermark
            )
            runs.append(run)
        return runs

    def lookup_runs(self, endpoint, inputs=None):
        by_run = self.pages_by_run(endpoint)
        required_urls = defaultdict(set)
        runs = []
        for row in self.table("lookup_inputs") if inputs is None else inputs:
            if row["ip"] is not None:
                required_urls[row["run_at"], row["source_name"]].add(
                    lookup_url(endpoint.paging, ip=row["ip"])
                )
        for key in sorted(required_urls):
            pages = [by_run.get(key, {}).get(url) for url in required_urls[key]]
            is_complete = all(page and page.readable for page in pages)
            runs.append(Run(key, {}, endpoint, Scan(is_complete, pages * is_complete)))
        return runs

    def loads(self, endpoint):
        """Return a separate run for each response, ordered by run key and then response ID."""
        pages = sorted(
            (Page(row, endpoint) for row in self.responses(endpoint)),
            key=lambda page: page.run,
        )
        return [
            Run(page.run, {None: page}, endpoint, scan({None: page}, endpoint))
            for page in pages
        ]
