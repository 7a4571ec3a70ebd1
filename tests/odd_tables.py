"""Generate random API runs with a high rate of edge cases.

All generated data is synthetic and deliberately malformed: pagination chains that merge or cycle, oversized
pages, misaligned offsets, values of the wrong type, and response bodies with invalid JSON.
"""

import copy
import json
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from shredline import CursorPaging, OffsetPaging, catalog
from shredline.catalog.bookings import BOOKINGS
from shredline.plans.paths import parse_body_path
from tests.building import ResponsesBuilder, watermark_table
from tests.sequential.loader import LandedTables

EDGE_CASE_VALUES = [
    *(
        None,
        True,
        False,
        0,
        1,
        -7,
        12.0,
        1.5,
        1e-7,
        2.5e22,
        2**63 - 1,
        -(2**63),
        2**63,
        10**12,
    ),
    *(
        "",
        " ",
        " 7 ",
        "+5",
        "7.00",
        "1e2",
        "nan",
        "-inf",
        "ON",
        " true ",
        "a|b",
        "ÀB@X.example ",
        "😀é",
    ),
    *(
        "2025-02-30",
        "2025-01-31",
        "2025-01-31 08:00:00.5+23:30",
        "1500-03-01T00:00:00Z",
    ),
    *(
        [],
        [{}],
        ["é\x7f\n", 1.0, None, ["a, b", 2]],
        {},
        {"HTTPCode2X": {"a": [1, [True]]}},
    ),
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"a":',
    "{} {}",
    "[1] ]",
    "1,2",
    "{'a': 1}",
    "[NaN]",
    '{"b": 1}',
]
EMPTY_BODIES = ["{}", " [ ] ", "null"]

_COPIED_TABLES = "lookup_inputs lookup_responses published_tickers published_charges orders lineitem conversations"
_EDGE_CASE_PROPS = [
    *MALFORMED_BODIES,
    *EMPTY_BODIES,
    '{"K": 1}',
    *(json.dumps({"k": value}) for value in EDGE_CASE_VALUES),
]


def write_with_edge_cases(source_dir, output_dir):
    """Copy the landed tables, adding edge-case runs to every listing endpoint and edge-case rows to ``events``."""
    rng = random.Random(7)
    landed = LandedTables(source_dir)
    extra_tables = {"api_watermark": []}
    for index, endpoint in enumerate([*catalog.LISTINGS, BOOKINGS], 1):
        generator = RandomRunGenerator(
            endpoint,
            _make_record_mutator(landed, endpoint, rng),
            rng,
            first_id=index << 56,
        )
        watermarks = generator.add_sources(12)
        extra_tables.setdefault(endpoint.landing.table, []).extend(
            [generator.table(), generator.table().slice(0, 9)]
        )
        extra_tables["api_watermark"].append(watermark_table(endpoint, watermarks))
    extra_tables["events"] = [
        pa.table({"event_id": [0] * len(_EDGE_CASE_PROPS), "props": _EDGE_CASE_PROPS})
    ]
    for name, tables in extra_tables.items():
        all_tables = [pq.read_table(f"{source_dir}/{name}.parquet"), *tables]
        pq.write_table(
            pa.concat_tables(all_tables, promote_options="default"),
            output_dir / f"{name}.parquet",
        )
    for name in _COPIED_TABLES.split():
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")


def _make_record_mutator(landed, endpoint, rng):
    """Return a function that copies a sampled record, occasionally replacing one value with an edge case."""
    records = [record for page in landed.answers(endpoint) for record in page.records]
    serialized = [
        json.dumps(record) for record in records if isinstance(record, dict) and record
    ]
    samples = [json.loads(text) for text in rng.sample(serialized, 60)]

    def make_record(page_size):
        record = container = copy.deepcopy(rng.choice(samples))
        while rng.random() < 0.6 / page_size or container is not record:
            key = rng.choice(
                list(container)
                if isinstance(container, dict)
                else range(len(container))
            )
            if not (
                isinstance(container[key], dict | list)
                and container[key]
                and rng.random() < 0.8
            ):
                container[key] = rng.choice(EDGE_CASE_VALUES)
                break
            container = container[key]
        if page_size > 5 and type(record.get("id")) is int:
            record["id"] = rng.randrange(3000)
        return record

    return make_record


class RandomRunGenerator(ResponsesBuilder):
    """Generate random runs for an endpoint, calling ``make_record(page_size)`` for each record."""

    def __init__(self, endpoint, make_record, rng, first_id=1):
        super().__init__(endpoint, first_id)
        self._make_record = make_record
        self._chance = rng
        self._paging = endpoint.paging

    def add_sources(self, count):
        """Add sources, skewed so the first has about a third of the runs, and return watermarks for the others."""
        watermarks = {}
        for index in range(count):
            source = f"odd-{'aÄ😀ｚ'[index % 4]}{index}"
            for run in range(20, 20 + (4 if index else 2 * count)):
                self._add_run({"run": run, "source": source})
            if isinstance(self._paging, OffsetPaging):
                watermarks[source] = self._chance.choice(
                    [None, "", "0", "3", "007", "12", "20", "25", "-1", "2 "]
                )
            elif self.endpoint.is_paged:
                watermarks[source] = self._chance.choice(
                    [None, "", "p0", "p1", "p2", "gone", self._paging.first]
                )
        return dict(list(watermarks.items())[1:])

    def _add_run(self, run_key):
        rng = self._chance
        if isinstance(self._paging, OffsetPaging):
            page_size = self._paging.page_size
            num_pages = rng.randrange(1, 4) + (run_key["run"] - 20) // 2
            shift = 0 if self._paging.aligned else rng.choice([0, 0, 1, 2])
            for index in range(num_pages):
                normal_length = (
                    page_size if index < num_pages - 1 else rng.randrange(page_size + 1)
                )
                length = rng.choice(
                    [normal_length] * 9 + [0, 1, page_size + 1, 3 * page_size]
                )
                offset = self._paging.start_offset + shift + index * page_size
                self._add_page(
                    length,
                    offset + rng.choice([0] * 12 + [1, -99, 7 * page_size]),
                    None,
                    run_key,
                )
        elif self.endpoint.is_paged:
            page_tokens = [
                f"p{index}"
                for index in range(rng.randrange(1, 5) + (run_key["run"] - 20) // 2)
            ]
            for request, next_token in zip(
                [self._paging.first, *page_tokens], [*page_tokens, None]
            ):
                link = rng.choice(
                    [next_token] * 7
                    + [None, rng.choice(page_tokens), f"p{len(page_tokens)}"]
                )
                self._add_page(
                    rng.choice([1] * 6 + [2] * 6 + [0]), request, link, run_key
                )
        else:
            self._add_page(rng.choice([0, 1, 1, 1, 2, 3]), None, None, run_key)

    def _add_page(self, length, request, link, run_key):
        rng = self._chance
        if rng.random() < 0.1:
            self.add_text("busy", request, status=503, **run_key)
        body = [
            self._make_record(length * (1 + 3 * self.endpoint.is_paged))
            for _ in range(length)
        ]
        if (
            body
            and isinstance(self._paging, CursorPaging)
            and "[-1]" in self._paging.link_path
        ):
            body[-1]["id"] = link or rng.choice(["", 17, "end"])
        if body and rng.random() < 0.05:
            body = rng.choice([body[0], None, [7, *body[1:]]])
        for key in reversed(parse_body_path(self.endpoint.entrypoint)):
            body = {
                key: body,
                "next_url": link,
                "next_cursor": link,
                "total": rng.choice([9, "31", 1.5]),
            }
        text = json.dumps(
            body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        self.add_text(
            text,
            request,
            status=rng.choice([200] * 60 + [299, 400, 404, None]),
            **run_key,
        )
        if rng.random() < 0.04:
            self.add_text(
                rng.choice([*MALFORMED_BODIES, *EMPTY_BODIES, text + "x"]),
                request,
                **run_key,
            )
