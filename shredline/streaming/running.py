"""Run streaming queries with a processing-time or available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shredline.sinks.warehouse import Warehouse

# Takes a micro-batch and its batch id. The last batch is replayed after a crash.
BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that runs at an interval such as ``"1 minute"``, or else until caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def run_until_caught_up(
    stream: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Process all data that has landed since the checkpoint, then stop. Suitable for scheduled jobs."""
    start_stream(stream, handler, checkpoint).awaitTermination()


def append_until_caught_up(
    stream: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    """Append a stream's new rows to a Parquet directory exactly once, then return its full contents."""
    path = f"{warehouse.path}/streams/{name}"
    writer = stream.writeStream.option("checkpointLocation", warehouse.checkpoint(name))
    writer.trigger(availableNow=True).start(path, format="parquet").awaitTermination()
    return warehouse.spark.read.schema(stream.schema).parquet(path)
