"""The warehouse: production tables and loader metadata under a single root directory."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from shredline.operators.frames import extract_identifiers, run_query
from shredline.plans import Endpoint, Model
from shredline.sinks.folders import Folder, new_shared_path
from shredline.sinks.table import Table


class Warehouse:
    """Resolves the tables stored under a root directory. All table state lives in that directory.

    Attributes:
        watermark_lock: Guards updates to the watermark table, which all endpoints share.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.watermark_lock = threading.Lock()
        self._view_prefix: str | None = None
        self._view_lock = threading.Lock()

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_shared_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return the table at a path relative to the warehouse root."""
        return Table(self.spark, f"{self.path}/{name}")

    def target(self, model: Model) -> Table:
        """Return a model's production table."""
        return self.table(f"tables/{model.name}")

    def history(self, model: Model) -> Table:
        """Return the table of a model's accepted rows, tagged by run and used to apply late runs in order."""
        return self.table(f"history/{model.name}")

    def published(self, referenced_in: str | None = None) -> dict[str, DataFrame]:
        """Read the production tables, keyed by name, optionally only those referenced in a SQL string."""
        names = Folder(self.spark, f"{self.path}/tables").file_sizes().keys()
        selected_names = (
            names
            if referenced_in is None
            else names & extract_identifiers(referenced_in)
        )
        tables = {name: self.table(f"tables/{name}") for name in selected_names}
        return {name: table.read() for name, table in tables.items() if table.exists()}

    def sql(self, query: str) -> DataFrame:
        """Run a SELECT, resolving each model name to the current snapshot of its production table."""
        return run_query(self.spark, query, self.published(query))

    def create_views(self, prefix: str = "") -> None:
        """Register a temp view for each production table. Loads through this instance refresh the views."""
        self._view_prefix = prefix
        self.refresh_views()

    def refresh_views(self) -> None:
        """Refresh the temp views, if enabled, to reflect the tables' current rows."""
        if self._view_prefix is not None:
            with self._view_lock:
                for name, df in self.published().items():
                    df.createOrReplaceTempView(self._view_prefix + name)

    def kept_stage(self, model: Model) -> Table:
        """Return the table of staged rows from runs that failed an audit, tagged by run and load."""
        return self.table(f"kept/{model.stage_name}")

    def quarantine(self, name: str) -> Table:
        """Return a table of quarantined rows or responses and their rejection reasons."""
        return self.table(f"quarantine/{name}")

    def run_log(self, endpoint: Endpoint) -> Table:
        """Return the table that records the outcome of each loaded run of an endpoint."""
        return self.table(f"run_log/{endpoint.name}")

    def watermarks(self) -> Table:
        """Return the table of staged and committed watermarks for each source and endpoint."""
        return self.table("api_watermark")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream that writes to this warehouse."""
        return f"{self.path}/checkpoints/{stream_name}"
