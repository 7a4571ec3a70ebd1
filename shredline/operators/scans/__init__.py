"""Scans apply a pagination rule to select a run's landed pages and check that the run is complete.

Scans read only a narrow index of the pages, never their content.
"""

from shredline.operators.scans.index import PAGE, PageIndex, Scan
from shredline.operators.scans.links import chain_high_water, scan_chain
from shredline.operators.scans.lookups import (
    lookup_requests,
    lookup_responses,
    lookup_url,
    scan_lookups,
)
from shredline.operators.scans.offsets import (
    is_page_offset,
    resume_offset,
    scan_offsets,
)
from shredline.plans import ChainPaging, OffsetPaging, PagingRule
from shredline.sinks.folders import ScratchDir

__all__ = [
    "PAGE",
    "PageIndex",
    "Scan",
    "chain_high_water",
    "is_page_offset",
    "lookup_requests",
    "lookup_responses",
    "lookup_url",
    "resume_offset",
    "scan_chain",
    "scan_lookups",
    "scan_offsets",
    "scan_pages",
]


def scan_pages(
    index: PageIndex,
    paging: OffsetPaging | ChainPaging | PagingRule,
    scratch: ScratchDir,
) -> Scan:
    """Scan the runs of a paginated endpoint."""
    if isinstance(paging, PagingRule):
        return paging.scan(index, scratch)
    if isinstance(paging, OffsetPaging):
        return scan_offsets(index, paging, scratch)
    return scan_chain(index, paging, scratch)
