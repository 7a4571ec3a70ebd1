"""Scan endpoints that use offset pagination."""

from shredline.operators.frames import RUN_KEYS, aggregate, attach, select
from shredline.operators.scans.index import PAGE, PageIndex, Scan
from shredline.plans import OffsetPaging
from shredline.sinks.folders import ScratchDir


def resume_offset(watermark: str, paging: OffsetPaging) -> str:
    """Build the SQL expression for the first offset to read; null if the watermark is not a valid offset."""
    return rf"""CASE
        WHEN {watermark} IS NULL THEN {paging.start_offset}L
        WHEN {watermark} RLIKE r'\A[0-9]{{1,18}}\z' THEN try_cast({watermark} AS bigint)
    END"""


def is_page_offset(offset: str, paging: OffsetPaging) -> str:
    """Build a SQL predicate that checks whether an offset falls on a page boundary."""
    return (
        f"pmod({offset}, {paging.page_size}) = {paging.start_offset % paging.page_size}"
    )


def scan_offsets(index: PageIndex, paging: OffsetPaging, scratch: ScratchDir) -> Scan:
    """Scan each run's pages up to and including the first blank, partial or broken block.

    A blank block has no rows to group, so each page also emits block 0 and the following block as
    candidates. The scan ends at the lowest candidate that meets a stop condition or has no pages.
    """
    pages = select(index.pages, "*", start=resume_offset("mark", paging))
    offset_in_page = (
        f"pmod(start - {paging.start_offset}, {paging.page_size})"
        if paging.aligned
        else "0"
    )
    first_page = f"(start - {offset_in_page})"
    is_aligned = (
        f"pmod(request, {paging.page_size}) = pmod({first_page}, {paging.page_size})"
    )
    is_eligible = f"state != 'blank' AND request >= {first_page} AND {is_aligned}"
    pages = select(
        pages,
        "*",
        block=f"IF({is_eligible}, (request - {first_page}) div {paging.block_size}, NULL)",
    )
    candidate_blocks = select(
        pages, "*", nominee="explode(array(0L, block, block + 1))"
    )
    blocks = aggregate(
        candidate_blocks.where("nominee IS NOT NULL"),
        [*RUN_KEYS, "nominee"],
        shortest="min(record_count) FILTER (WHERE block = nominee)",
        broken_at="min(request) FILTER (WHERE block = nominee AND state = 'broken')",
    )
    last_blocks = aggregate(
        blocks.where(
            f"broken_at IS NOT NULL OR coalesce(shortest, 0) < {paging.page_size}"
        ),
        RUN_KEYS,
        last_block="min(nominee)",
        broken_at="min_by(broken_at, nominee)",
    )
    scanned_pages = scratch.save(
        select(
            attach(pages, last_blocks, RUN_KEYS),
            *PAGE,
            "start",
            fault="""IF(
                start IS NULL,
                concat('the watermark "', mark, '" is not an offset'),
                concat('the page at offset ', broken_at, ' is broken')
            )""",
            delivered="broken_at IS NULL AND block <= last_block",
        )
    )
    high_water_expr = (
        "greatest(max(start), max(IF(delivered, request + record_count, NULL)))"
    )
    return Scan(
        runs=aggregate(
            scanned_pages,
            RUN_KEYS,
            fault="max(fault)",
            high_water=f"IF(max(fault) IS NULL, string({high_water_expr}), NULL)",
        ),
        pages=select(
            scanned_pages.where("delivered"),
            *PAGE,
            first_position="greatest(start - request, 0)",
        ),
    )
