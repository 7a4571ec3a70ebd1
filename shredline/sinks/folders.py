"""Directory and scratch storage helpers for Hadoop-compatible file systems."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shredline.errors import SettingError
from shredline.session import is_local


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across jobs and retries."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the folder that all executors share, ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise SettingError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shredline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{unique_name(prefix)}"


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use by tools other than Spark."""
        return self._file_system.makeQualified(self._location).toUri().toString()

    @property
    def qualified(self) -> str:
        """The fully qualified path, in the format Spark uses."""
        return self._file_system.makeQualified(self._location).toString()

    def contains(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._file_system.exists(self._hadoop_path(self._location, name))

    def file_sizes(self) -> dict[str, int]:
        """Map entry names to sizes in bytes, excluding the hidden entries that Spark ignores."""
        if not self._file_system.exists(self._location):
            return {}
        entries = self._file_system.listStatus(self._location)
        sizes = {entry.getPath().getName(): entry.getLen() for entry in entries}
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small file. Return False without overwriting if it already exists."""
        target_path = self._hadoop_path(self._location, name)
        temp_path = self._hadoop_path(self._location, unique_name("_draft"))
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._file_system.exists(target_path) and self._file_system.rename(
            temp_path, target_path
        )


class ScratchDir(Folder):
    """A temporary directory in shared storage for one job's intermediate results.

    Data materialized here is computed once, survives executor loss and has size statistics that
    Spark uses to plan broadcast joins. When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, prefix: str = "scratch") -> None:
        super().__init__(spark, new_shared_path(spark, prefix))

    @classmethod
    def until_exit(cls, spark: SparkSession) -> ScratchDir:
        """Create a directory that is deleted on application exit, to back a returned DataFrame."""
        scratch = cls(spark)
        scratch._file_system.mkdirs(scratch._location)
        scratch._file_system.deleteOnExit(scratch._location)
        return scratch

    def save(self, df: DataFrame, prefix: str = "step") -> DataFrame:
        """Materialize a DataFrame as Parquet in a new subdirectory and read it back."""
        path = f"{self.path}/{unique_name(prefix)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def save_measured(
        self, df: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a DataFrame and compute SQL aggregates over it in the same pass."""
        observation = Observation()
        metrics = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        return self.save(df.observe(observation, *metrics)), observation.get

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize a DataFrame and count its rows in the same pass."""
        saved_df, metrics = self.save_measured(df, row_count="count(*)")
        return saved_df, metrics["row_count"]

    def discard(self) -> None:
        """Recursively delete this directory, which no other job writes to."""
        self._file_system.delete(self._location, True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()
