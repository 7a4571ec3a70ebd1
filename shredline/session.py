"""SparkSession configuration and concurrent job submission."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_JOBS = 8

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_METHOD_BYTES = "8000"
_limit_ref_counts: Counter[SparkSession] = Counter()
_limit_lock = Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library also works with any other."""
    builder = SparkSession.builder.appName("shredline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of generated methods so the JVM can JIT-compile them.

    Whole-stage codegen fuses a stage into one method. For wide tables this exceeds 8,000 bytes,
    above which the JVM only interprets it. The limit is reference-counted and unset when the last
    thread exits the context. A user-configured limit is left unchanged.
    """
    with _limit_lock:
        if (
            manages_limit := spark in _limit_ref_counts
            or spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
        ):
            spark.conf.set(HUGE_METHOD_LIMIT_KEY, _MAX_COMPILED_METHOD_BYTES)
            _limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _limit_lock:
                _limit_ref_counts[spark] -= 1
                if not _limit_ref_counts[spark]:
                    del _limit_ref_counts[spark]
                    spark.conf.unset(HUGE_METHOD_LIMIT_KEY)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    jobs = list(jobs)
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
