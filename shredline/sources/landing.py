"""Read landed responses with their declared schema from Parquet, JSON Lines or individual files.

Every format is normalized to a *responses* DataFrame: one row per HTTP attempt with ``response_id``,
``source_name``, ``run_at``, ``request``, ``http_status``, ``landed_at`` and ``body``. Later
attempts have higher ids, and rows with the same id are duplicates.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shredline.functions.sql_text import literal, quoted, schema_ddl
from shredline.functions.times import to_utc_date
from shredline.plans import Endpoint
from shredline.sinks.folders import Folder

# Preserve microsecond precision. Fail on a malformed line, since skipping it would lose an attempt.
_JSON_LINES_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


def landing_columns(endpoint: Endpoint) -> dict[str, str]:
    """Return the column names and Spark SQL types of an endpoint's landing table."""
    columns = {"response_id": "bigint", "source_name": "string", "run_at": "timestamp"}
    if endpoint.landing.endpoint_name:
        columns["endpoint_name"] = "string"
    if endpoint.landing.request_column:
        columns[endpoint.landing.request_column] = getattr(
            endpoint.paging, "request_type", "string"
        )
    return columns | {"http_status": "int", "landed_at": "timestamp", "body": "string"}


def as_responses(landing_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Select an endpoint's responses from a batch or streaming read of its landing table."""
    if endpoint.landing.endpoint_name:
        landing_df = landing_df.where(
            f"endpoint_name = {literal(endpoint.landing.endpoint_name)}"
        )
    request_expr = (
        quoted(endpoint.landing.request_column) if endpoint.is_paged else literal(None)
    )
    return landing_df.selectExpr(
        "response_id",
        "source_name",
        "run_at",
        f"{request_expr} AS request",
        "http_status",
        "landed_at",
        "body",
    )


@dataclass(frozen=True)
class LandingZone:
    """A directory of landing tables, each a file or directory named ``<table>.<format>``."""

    spark: SparkSession
    path: str
    format: Literal["parquet", "json"] = "parquet"

    def table_location(self, name: str) -> str:
        """Return the path of a Parquet table stored alongside the responses, such as a lookup's inputs."""
        return f"{self.path}/{name}.parquet"

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a Parquet table from the landing zone, inferring the schema if none is given."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.table_location(name))

    def table_stream(
        self, name: str, schema: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a Parquet table from the landing zone as a file stream."""
        return (
            self._stream_reader(files_per_batch)
            .schema(schema)
            .parquet(self.table_location(name))
        )

    def inputs(
        self, endpoint: Endpoint, published: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return the published tables plus any others the lookup query references, read from this zone."""
        names = set(re.findall(r"\{([A-Za-z]\w*)\}", endpoint.paging.query)) - {
            "runs",
            *published,
        }
        return {**published, **{name: self.table(name) for name in names}}

    def location(self, endpoint: Endpoint) -> str:
        """Return the path of the endpoint's landing table."""
        return f"{self.path}/{endpoint.landing.table}.{self.format}"

    def has_landed(self, endpoint: Endpoint) -> bool:
        """Return whether the endpoint's landing table has any files."""
        return bool(Folder(self.spark, self.location(endpoint)).file_sizes())

    def last_response_id(self, endpoint: Endpoint) -> int:
        """Return the maximum ``response_id`` in the endpoint's landing table, or 0 if it is empty."""
        if not self.has_landed(endpoint):
            return 0
        return (
            self.landed(endpoint).selectExpr("coalesce(max(response_id), 0)").first()[0]
        )

    def landed(self, endpoint: Endpoint) -> DataFrame:
        """Read the endpoint's entire landing table with its original columns."""
        return self._load(self.spark.read, endpoint)

    def responses(self, endpoint: Endpoint) -> DataFrame:
        """Read all of an endpoint's responses that have landed so far."""
        return as_responses(self.landed(endpoint), endpoint)

    def response_stream(
        self, endpoint: Endpoint, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an endpoint's responses as a file stream."""
        return as_responses(
            self._load(self._stream_reader(files_per_batch), endpoint), endpoint
        )

    def land_responses(self, responses: DataFrame, endpoint: Endpoint) -> None:
        """Append an endpoint's responses to its landing table."""
        landing_df = responses.selectExpr(
            "*", f"{literal(endpoint.landing.endpoint_name)} AS endpoint_name"
        )
        if endpoint.landing.request_column:
            landing_df = landing_df.withColumnRenamed(
                "request", endpoint.landing.request_column
            )
        columns = landing_columns(endpoint).items()
        cast_exprs = (
            f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}"
            for name, sql_type in columns
        )
        self.land(landing_df.selectExpr(*cast_exprs), endpoint)

    def land(self, landing_df: DataFrame, endpoint: Endpoint) -> None:
        """Append rows that match the schema of an endpoint's landing table.

        JSON Lines files have no statistics for data skipping, so they are partitioned by UTC
        arrival date. Shared JSON tables are partitioned by endpoint first.
        """
        partition_columns = []
        if self.format == "json":
            partition_columns = (
                ["endpoint_name", "landed_day"]
                if endpoint.landing.endpoint_name
                else ["landed_day"]
            )
            landing_df = landing_df.selectExpr(
                "*", f"{to_utc_date('landed_at')} AS landed_day"
            )
            landing_df = landing_df.hint("rebalance", *partition_columns)
        writer = (
            landing_df.write.mode("append")
            .partitionBy(*partition_columns)
            .options(**self._options)
        )
        writer.format(self.format).save(self.location(endpoint))

    def _stream_reader(self, files_per_batch: int | None) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, endpoint: Endpoint
    ) -> DataFrame:
        reader = reader.schema(schema_ddl(landing_columns(endpoint))).options(
            **self._options
        )
        return reader.format(self.format).load(self.location(endpoint))

    @property
    def _options(self) -> dict[str, str]:
        return _JSON_LINES_OPTIONS if self.format == "json" else {}


def read_body_files(
    spark: SparkSession, directory: str, source_name: str = "files"
) -> DataFrame:
    """Read responses from a directory with one ``<response_id>.json`` file per body.

    Each file is read whole and treated as a successful response, timestamped with its modification
    time. ``body_bytes`` is the file size. ``body`` is null if the file is not valid UTF-8.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.json", recursiveFileLookup="true"
    )
    return reader.load(directory).selectExpr(
        r"try_cast(regexp_extract(path, r'/(-?[0-9]+)\.json$') AS bigint) AS response_id",
        f"{literal(source_name)} AS source_name",
        "modificationTime AS run_at",
        f"{literal(None)} AS request",
        "200 AS http_status",
        "modificationTime AS landed_at",
        "try_validate_utf8(string(content)) AS body",
        "length AS body_bytes",
    )
