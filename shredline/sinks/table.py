"""Versioned Parquet tables with atomic commits.

Spark's plain Parquet tables do not support MERGE, and overwriting one exposes readers to a mix of
old and new data. Tables here instead consist of immutable Parquet files and versioned manifests
listing the active files. Each write adds data files and then commits the next manifest. Upserts
range-partition files by key, so later writes rewrite only the files covering the affected keys.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shredline.errors import ConcurrentWriteError, UnknownNameError
from shredline.functions.sql_text import schema_ddl
from shredline.operators.frames import create_empty_df, filter_by_keys
from shredline.session import compilable_code
from shredline.sinks.folders import Folder, unique_name

_SMALL_FILE_BYTES = 512 << 10
_MAX_SMALL_FILES = 30


@dataclass(frozen=True)
class IdempotencyToken:
    """Identifies a write, so a restarted writer can check whether it was already committed."""

    writer: str
    batch: str


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's schema and data files.

    Attributes:
        number: The version number, starting at 1. Version 0 means the table does not exist.
        columns: The Spark SQL type of each column, in order. Older files may lack newer columns.
        files: The size of each data file in bytes, keyed by path relative to the table.
        receipts: The last committed batch of each writer that supplied an idempotency token.
    """

    number: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    files: Mapping[str, int] = field(default_factory=dict)
    receipts: Mapping[str, str] = field(default_factory=dict)

    @property
    def small_files(self) -> set[str]:
        """The files small enough to be worth compacting."""
        return {name for name, size in self.files.items() if size < _SMALL_FILE_BYTES}

    @property
    def large_files(self) -> set[str]:
        """The files at or above the compaction size threshold."""
        return self.files.keys() - self.small_files

    def followed_by(self, **changes: object) -> TableVersion:
        """Return the next version with the given attributes updated."""
        return replace(self, number=self.number + 1, **changes)


class Table:
    """A versioned table that supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/versions")

    def current(self) -> TableVersion:
        """Return the latest committed version, using binary search since streaming creates many."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return self._version(
            bisect_left(
                range(1, upper_bound), True, lo=upper_bound // 2, key=self._lacks
            )
        )

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return not self._lacks(1)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the given version (latest by default), unaffected by later commits."""
        version = version or self.current()
        if not version.columns:
            raise UnknownNameError(f"there is no table at {self.path}")
        return self._read_files(version.files, version.columns)

    def holds(self, receipt: IdempotencyToken) -> bool:
        """Return whether the token matches its writer's last committed batch."""
        return self.current().receipts.get(receipt.writer) == receipt.batch

    def commit(
        self, version: TableVersion, receipt: IdempotencyToken | None = None
    ) -> None:
        """Atomically commit a prepared version, recording the idempotency token if given."""
        if receipt:
            version = replace(
                version, receipts={**version.receipts, receipt.writer: receipt.batch}
            )
        manifest_json = json.dumps(asdict(version))
        if not self._versions.create_text(f"{version.number}.json", manifest_json):
            raise ConcurrentWriteError(f"another writer has changed {self.path}")

    def create(self, columns: Mapping[str, str]) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.commit(TableVersion().followed_by(columns=columns))

    def overwrite(
        self, rows: DataFrame, receipt: IdempotencyToken | None = None
    ) -> None:
        """Overwrite the table's data and schema."""
        base = self.current()
        self.commit(
            base.followed_by(columns=dict(rows.dtypes), files=self._write_files(rows)),
            receipt,
        )

    def append(self, rows: DataFrame, receipt: IdempotencyToken | None = None) -> None:
        """Append rows, merge new columns into the schema and compact small files once too many exist."""
        base = self.current()
        columns = {**base.columns, **dict(rows.dtypes)}
        files_to_compact = (
            base.small_files if len(base.small_files) > _MAX_SMALL_FILES else set()
        )
        files = self._rewrite(base, files_to_compact, _rebalance) | self._write_files(
            rows
        )
        self.commit(base.followed_by(columns=columns, files=files), receipt)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        receipt: IdempotencyToken | None = None,
    ) -> None:
        """Upsert rows by key. Keys in ``rows`` must be unique and non-null."""
        self.commit(self.prepare_upsert(self.current(), rows, keys), receipt)

    def replace(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
        receipt: IdempotencyToken | None = None,
    ) -> None:
        """Delete all rows matching the keys in ``replaced`` (default: ``rows``), then insert ``rows``."""
        self.commit(self.prepare_replace(self.current(), rows, keys, replaced), receipt)

    def prepare_upsert(
        self,
        base: TableVersion,
        rows: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
    ) -> TableVersion:
        """Like :meth:`prepare_replace` for unique keys, with new files range-partitioned and sorted by key."""
        return self.prepare_replace(
            base,
            rows,
            keys,
            replaced,
            lambda df: df.repartitionByRange(*keys).sortWithinPartitions(*keys),
        )

    def prepare_replace(
        self,
        base: TableVersion,
        rows: DataFrame,
        keys: Sequence[str],
        replaced: DataFrame | None = None,
        partitioner: Callable[[DataFrame], DataFrame] | None = None,
    ) -> TableVersion:
        """Write the data files for :meth:`replace` on top of ``base`` and return the version to commit.

        Rewrites only files containing a matching key, plus small files, which are compacted.
        """
        columns = {**base.columns, **dict(rows.dtypes)}
        retained_files = base.files
        new_files = self._write_files(partitioner(rows) if partitioner else rows)
        if retained_files and (new_files or replaced is not None):
            delete_keys_df = (
                self._read_files(new_files, columns) if replaced is None else replaced
            ).select(*keys)
            files_to_rewrite = base.small_files | self._files_with_keys(
                base.large_files, delete_keys_df
            )
            evolved_base, partitioner = (
                replace(base, columns=columns),
                partitioner or _rebalance,
            )
            retained_files = self._rewrite(
                evolved_base,
                files_to_rewrite,
                lambda df: partitioner(
                    df.join(delete_keys_df, delete_keys_df.columns, "anti")
                ),
            )
        return base.followed_by(columns=columns, files={**retained_files, **new_files})

    def unused_files(self, keep_versions: int = 1) -> list[str]:
        """List data files not referenced by the last ``keep_versions`` versions, for retention cleanup.

        Call this only when no job is writing to the table, since uncommitted files appear unused.
        """
        latest = self.current().number
        versions = map(
            self._version, range(max(1, latest - keep_versions + 1), latest + 1)
        )
        referenced_files = {name for version in versions for name in version.files}
        names = [
            name
            for name in Folder(self.spark, self.path).file_sizes()
            if name.startswith("data-")
        ]
        folders = {name: Folder(self.spark, f"{self.path}/{name}") for name in names}
        all_files = (
            f"{name}/{file}"
            for name, folder in folders.items()
            for file in folder.file_sizes()
        )
        return [
            f"{self.path}/{name}" for name in all_files if name not in referenced_files
        ]

    def _version(self, number: int) -> TableVersion:
        return (
            TableVersion(**json.loads(self._versions.read_text(f"{number}.json")))
            if number
            else TableVersion()
        )

    def _lacks(self, version_number: int) -> bool:
        return not self._versions.contains(f"{version_number}.json")

    def _rewrite(
        self,
        base: TableVersion,
        names: set[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> dict[str, int]:
        """Rewrite the named files with ``transform`` applied and return the updated file listing."""
        files = {name: size for name, size in base.files.items() if name not in names}
        return (
            files | self._write_files(transform(self._read_files(names, base.columns)))
            if names
            else files
        )

    def _files_with_keys(self, names: set[str], keys: DataFrame) -> set[str]:
        if not names:
            return set()
        existing_df = self._read_files(names, dict(keys.dtypes)).selectExpr(
            "*", "substring_index(_metadata.file_path, '/', -2) AS _file"
        )
        return {
            row["_file"]
            for row in filter_by_keys(existing_df, keys, keys.columns)
            .select("_file")
            .distinct()
            .collect()
        }

    def _write_files(self, rows: DataFrame) -> dict[str, int]:
        name = unique_name("data")
        folder = Folder(self.spark, f"{self.path}/{name}")
        observation = Observation()
        with compilable_code(rows.sparkSession):
            rows.observe(observation, F.expr("count(*) AS row_count")).write.parquet(
                folder.path
            )
        sizes = folder.file_sizes() if observation.get["row_count"] else {}
        return {f"{name}/{file}": size for file, size in sizes.items()}

    def _read_files(
        self, names: Iterable[str], columns: Mapping[str, str]
    ) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names]
        if not paths:
            return create_empty_df(self.spark, columns)
        return self.spark.read.schema(schema_ddl(columns)).parquet(*paths)


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")
