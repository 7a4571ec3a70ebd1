"""Determine which start offsets yield a valid block scan, for all offsets at once.

A block can begin at any page. Scans that end at the same block differ only in their start offset,
so each is accepted if and only if it starts after the last bad row of the longest one.
"""

from pyspark.sql import DataFrame

from shredline.operators.frames import RUN_KEYS, aggregate, attach, select
from shredline.operators.scans import PageIndex, is_page_offset
from shredline.operators.windows import with_preceding_aggregates
from shredline.plans import OffsetPaging
from shredline.sinks.folders import ScratchDir

# Watermarks have at most 18 digits, so no scan approaches an offset of twice this limit.
_WATERMARK_LIMIT = 10**18


def offset_moves(
    index: PageIndex,
    row_keys: DataFrame,
    row_count: int,
    paging: OffsetPaging,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each run's possible watermark transitions, from ``origin`` to ``mark``.

    Args:
        index: Page index for the runs.
        row_keys: The ``response_id``, ``etl_position``, ``row_key`` and ``invalid`` flag of each row.
        row_count: Number of rows in ``row_keys``.
        paging: Pagination config that defines the page and block sizes.
        scratch: Scratch directory used to materialize the scans.
    """
    is_aligned = is_page_offset("request", paging) if paging.aligned else "true"
    pages = index.pages.where(
        f"state != 'blank' AND {is_aligned} AND request > -{paging.page_size} AND request < {2 * _WATERMARK_LIMIT}"
    )
    scans = scratch.save(_find_successful_scans(pages, paging, scratch, index.size))
    bad_rows = _find_bad_rows(pages, row_keys, row_count, paging, scratch)

    bad_rows_by_block = select(
        bad_rows, "*", first_page=_preceding_offsets_expr(paging, paging.block_pages)
    )
    scanned_bad_rows = bad_rows_by_block.join(scans, [*RUN_KEYS, "first_page"]).where(
        f"bad_once_read < last_block + {paging.block_size}"
    )
    last_bad_rows = aggregate(
        scanned_bad_rows,
        [*RUN_KEYS, "last_block"],
        bad="max(struct(request, etl_position))",
    )

    candidates = select(
        attach(scans, last_bad_rows, [*RUN_KEYS, "last_block"], "left"),
        "*",
        origin=f"explode(sequence(first_page, first_page + {(paging.page_size - 1) * paging.aligned}))",
    )
    accepted = candidates.where(f"""origin < least(reached, {_WATERMARK_LIMIT}) AND (
            bad IS NULL
            OR first_page > bad.request
            OR first_page = bad.request AND origin - first_page > bad.etl_position
        )""")
    return select(accepted, *RUN_KEYS, origin="string(origin)", mark="string(reached)")


def _preceding_offsets_expr(paging: OffsetPaging, count: int) -> str:
    """Build a SQL generator of ``count`` consecutive page offsets, ending at the current page."""
    step = paging.page_size
    return f"explode(sequence(request - {(count - 1) * step}, request, {step}))"


def _find_successful_scans(
    pages: DataFrame, paging: OffsetPaging, scratch: ScratchDir, page_count: int
) -> DataFrame:
    """Return the ``first_page``, ``last_block`` and end offset (``reached``) of each successful scan."""
    is_in_block = f"request < first_page + {paging.block_size}"
    blocks = aggregate(
        select(
            pages,
            "*",
            first_page=_preceding_offsets_expr(paging, 2 * paging.block_pages),
        ),
        [*RUN_KEYS, "first_page"],
        has_pages=f"any({is_in_block})",
        is_followed=f"any(NOT {is_in_block})",
        is_broken=f"any({is_in_block} AND state = 'broken')",
        is_short=f"any({is_in_block} AND record_count < {paging.page_size})",
        end_offset=f"max(IF({is_in_block}, request + record_count, NULL))",
    )
    blocks = select(
        blocks.where("has_pages"),
        "*",
        phase=f"pmod(first_page, {paging.block_size})",
        stop="IF(is_broken OR is_short OR NOT is_followed, struct(first_page, is_broken), NULL)",
    )
    window_kwargs = dict(
        order=["first_page"], descending=True, scratch=scratch, at_most=page_count
    )
    blocks = with_preceding_aggregates(
        blocks,
        {"later_stop": ("min", "stop")},
        by=[*RUN_KEYS, "phase"],
        **window_kwargs,
    )
    successful_blocks = select(
        blocks.where("NOT coalesce(stop, later_stop).is_broken"),
        "*",
        last_block="coalesce(stop, later_stop).first_page",
    )
    scans = with_preceding_aggregates(
        successful_blocks,
        {"later_end": ("max", "end_offset")},
        by=[*RUN_KEYS, "phase", "last_block"],
        **window_kwargs,
    )
    return select(
        scans,
        *RUN_KEYS,
        "first_page",
        "last_block",
        reached="greatest(end_offset, later_end)",
    )


def _find_bad_rows(
    pages: DataFrame,
    row_keys: DataFrame,
    row_count: int,
    paging: OffsetPaging,
    scratch: ScratchDir,
) -> DataFrame:
    """Find invalid or duplicate-key rows. A scan that includes one fails if it reaches page ``bad_once_read``."""
    page_alignments = select(
        pages,
        *RUN_KEYS,
        "response_id",
        "request",
        grid=f"pmod(request, {paging.page_size})",
    )
    rows = with_preceding_aggregates(
        row_keys.join(page_alignments, "response_id"),
        {"repeated_at": ("min", "request")},
        by=[*RUN_KEYS, "grid", "row_key"],
        order=["request", "etl_position"],
        descending=True,
        scratch=scratch,
        at_most=row_count,
    )
    rows = select(
        rows,
        *RUN_KEYS,
        "request",
        "etl_position",
        bad_once_read="IF(invalid, request, repeated_at)",
    )
    return rows.where("bad_once_read IS NOT NULL")
