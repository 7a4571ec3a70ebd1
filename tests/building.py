"""Helpers for building small landing tables in tests."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shredline import Backlog, Endpoint, Field, Landing, LandingZone, Model
from shredline.operators.answers import parse_latest_responses
from shredline.operators.watermarks import WATERMARK_COLUMNS
from shredline.sources.landing import as_responses, landing_columns

ITEM = Model(
    "items",
    [
        Field("id", "int", "root.id", key=True),
        Field("name", "str", "root.name", optional=True),
    ],
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=number - 1)


def items(*ids):
    return [{"id": item_id, "name": f"item {item_id}"} for item_id in ids]


def make_endpoint(*models, paging=None, **settings):
    landing = Landing("responses", "asked_for" if paging else None)
    return Endpoint("listing", models or [ITEM], landing, paging=paging, **settings)


def arrow_table(rows, columns):
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}),
    )


def watermark_table(endpoint, watermarks):
    common_fields = {"endpoint_name": endpoint.name, "etl_created_at": day(0)}
    rows = [
        {"source_name": source, "watermark_committed": watermark, **common_fields}
        for source, watermark in watermarks.items()
    ]
    return arrow_table(rows, WATERMARK_COLUMNS)


class ResponsesBuilder:
    """Builds rows for an endpoint's landing table, assigning ids in insertion order."""

    def __init__(self, endpoint, first_id=1):
        self.endpoint = endpoint
        self.rows = []
        self._first_id = first_id

    def add_text(self, text, request=None, *, run=1, source="a", status=200):
        self.rows.append(
            {
                "response_id": self._first_id + len(self.rows),
                "source_name": source,
                "run_at": day(run),
                "endpoint_name": self.endpoint.landing.endpoint_name,
                self.endpoint.landing.request_column: request,
                "http_status": status,
                "landed_at": day(run)
                + timedelta(hours=7 * (len(self.rows) % 9), microseconds=123_456),
                "body": text,
            }
        )
        return self

    def add(self, body, request=None, **kwargs):
        return self.add_text(json.dumps(body), request, **kwargs)

    def table(self):
        return arrow_table(self.rows, landing_columns(self.endpoint))

    def frame(self, spark):
        return as_responses(spark.createDataFrame(self.table()), self.endpoint)

    def pages(self, spark):
        return parse_latest_responses(self.frame(spark), self.endpoint)

    def backlog(self, spark):
        return Backlog(self.endpoint, self.frame(spark))

    def land(self, spark, landing_dir, *row_indices):
        """Write the rows at the given indices (all rows by default) to a new file in a landing zone."""
        table_dir = landing_dir / f"{self.endpoint.landing.table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = self.table().take(list(row_indices)) if row_indices else self.table()
        pq.write_table(
            table, table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
        )
        return LandingZone(spark, str(landing_dir))
