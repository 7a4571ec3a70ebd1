"""Operations on the two-phase watermark table.

A scan *stages* its high watermark. The watermark is *committed* only after the run is published,
and runs resume only from committed watermarks. A failure therefore causes reprocessing but never
skips records.
"""

from pyspark.sql import DataFrame

from shredline.functions.sql_text import literal
from shredline.operators.frames import aggregate, select

WATERMARK_KEYS = ("source_name", "endpoint_name")
WATERMARK_COLUMNS = {
    "source_name": "string",
    "endpoint_name": "string",
    "watermark_committed": "string",
    "watermark_staged": "string",
    "etl_created_at": "timestamp",
    "etl_updated_at": "timestamp",
}
COMMITTED_WATERMARK = "nullif(watermark_committed, '')"


def filter_by_endpoint(watermarks: DataFrame, endpoint_name: str) -> DataFrame:
    """Filter the watermark table to one endpoint."""
    return watermarks.where(f"endpoint_name = {literal(endpoint_name)}")


def get_committed_watermarks(watermarks: DataFrame, endpoint_name: str) -> DataFrame:
    """Return the endpoint's committed watermark (``mark``) for each ``source_name`` that has one."""
    committed = select(
        filter_by_endpoint(watermarks, endpoint_name),
        "source_name",
        mark=COMMITTED_WATERMARK,
    )
    return committed.where("mark IS NOT NULL")


def build_staged_watermarks(
    watermarks: DataFrame, runs: DataFrame, endpoint_name: str
) -> DataFrame:
    """Build the upsert rows that stage watermarks after the runs are scanned.

    Each source stages its latest run's ``high_water``, even if null, so a stale watermark from a
    failed run is never committed later. A source's row is inserted when it first has a watermark.
    """
    source_summary = aggregate(
        runs,
        ["source_name"],
        _position="max_by(high_water, run_at)",
        _first_position_at="min(run_at) FILTER (WHERE high_water IS NOT NULL)",
    )
    joined = source_summary.join(
        filter_by_endpoint(watermarks, endpoint_name), "source_name", "left"
    )
    return select(
        joined.where("endpoint_name IS NOT NULL OR _first_position_at IS NOT NULL"),
        "source_name",
        "watermark_committed",
        "etl_updated_at",
        endpoint_name=literal(endpoint_name),
        watermark_staged="_position",
        etl_created_at="coalesce(etl_created_at, _first_position_at)",
    )


def commit_positions(
    watermarks: DataFrame, runs: DataFrame, endpoint_name: str
) -> DataFrame:
    """Build the upsert rows that commit the latest watermark of each source with newly published runs.

    ``runs`` holds all logged runs, with ``is_new`` flagging the newly published ones. If a run
    accepted by an earlier load is now rejected, its source's watermark is rolled back.
    """
    source_summary = aggregate(
        runs,
        ["source_name"],
        _position="max_by(mark_after, run_at)",
        _has_new_runs="any(is_new)",
        _published_at="max(run_at) FILTER (WHERE is_new AND outcome = 'ok' AND high_water IS NOT NULL)",
    )
    joined = filter_by_endpoint(watermarks, endpoint_name).join(
        source_summary.where("_has_new_runs"), "source_name"
    )
    return select(
        joined.where(
            f"_published_at IS NOT NULL OR NOT _position <=> {COMMITTED_WATERMARK}"
        ),
        *WATERMARK_KEYS,
        "watermark_staged",
        "etl_created_at",
        watermark_committed="_position",
        etl_updated_at="coalesce(_published_at, etl_updated_at)",
    )


def build_reset_watermarks(watermarks: DataFrame, endpoint_name: str) -> DataFrame:
    """Build the upsert rows that reset every source of an endpoint to its first page."""
    reset_exprs = dict.fromkeys(
        ("watermark_committed", "watermark_staged"), literal(None)
    )
    rows = filter_by_endpoint(watermarks, endpoint_name)
    return select(
        rows, *WATERMARK_KEYS, "etl_created_at", "etl_updated_at", **reset_exprs
    )
