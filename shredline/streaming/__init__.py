"""Structured Streaming over landing files. Results do not depend on batch boundaries or late arrival."""

from shredline.streaming.loads import AppendingLoads, UpsertingLoads
from shredline.streaming.lookups import match_lookups
from shredline.streaming.progress import RunProgress
from shredline.streaming.running import (
    BatchHandler,
    append_until_caught_up,
    run_until_caught_up,
    start_stream,
)

__all__ = [
    "AppendingLoads",
    "BatchHandler",
    "RunProgress",
    "UpsertingLoads",
    "append_until_caught_up",
    "match_lookups",
    "run_until_caught_up",
    "start_stream",
]
