"""Pagination strategies for API endpoints."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import TYPE_CHECKING, ClassVar, Literal

from shredline.errors import DeclarationError
from shredline.plans.paths import WILDCARD, parse_body_path

if TYPE_CHECKING:
    from shredline.operators.scans import PageIndex, Scan
    from shredline.sinks.folders import ScratchDir

ResumeMode = Literal["reread", "skip"]


@dataclass(frozen=True)
class SinglePage:
    """No pagination: one request per run."""


@dataclass(frozen=True)
class OffsetPaging:
    """Offset-based pagination, with pages fetched in blocks.

    A scan stops after the first block that is entirely empty or contains a partial page.

    Attributes:
        page_size: The number of records in a full page.
        block_pages: The number of pages requested together as one block.
        start_offset: The initial offset when there is no watermark.
        offset_param: The query parameter for the offset.
        limit_param: The query parameter for the page size.
        aligned: Whether a resumed run keeps the original page boundaries and skips records before
            the watermark. Otherwise, pages start at the watermark itself.
    """

    request_type: ClassVar[str] = "bigint"

    page_size: int
    block_pages: int = 5
    start_offset: int = 0
    offset_param: str = "offset"
    limit_param: str = "limit"
    aligned: bool = True

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.block_pages < 1 or self.start_offset < 0:
            raise DeclarationError(
                "pages and blocks cannot be empty, nor offsets negative"
            )

    @property
    def block_size(self) -> int:
        """The offset increment between consecutive blocks."""
        return self.page_size * self.block_pages


@dataclass(frozen=True)
class CursorPaging:
    """Cursor-based pagination, where each response contains the next page's cursor.

    Attributes:
        link_path: The path to the next cursor in the response body, such as ``data[-1].id``.
        first: The cursor of the first page, if any.
        resume: Whether a resumed scan rereads the watermark page or only follows its link.
            Skipping it loses any records added to that page since the last load.
        page_size: The number of records to request per page.
        cursor_param: The query parameter for the cursor.
        limit_param: The query parameter for the page size.
    """

    link_path: str = "next_cursor"
    first: str | None = None
    resume: ResumeMode = "reread"
    page_size: int = 100
    cursor_param: str = "cursor"
    limit_param: str = "limit"

    def __post_init__(self) -> None:
        _validate_chain_paging(self.link_path, self.resume)


@dataclass(frozen=True)
class NextUrlPaging:
    """Link-based pagination, where each response contains the next page's URL.

    Attributes:
        first: The URL of the first page.
        link_path: The path to the next URL in the response body.
        resume: Whether a resumed scan rereads the watermark page or only follows its link.
    """

    first: str
    link_path: str = "next_url"
    resume: ResumeMode = "reread"

    def __post_init__(self) -> None:
        _validate_chain_paging(self.link_path, self.resume)


@dataclass(frozen=True)
class LookupPaging:
    """One request per row of a query, with each response body treated as a single record.

    Attributes:
        query: Spark SQL returning ``source_name``, ``run_at`` and the lookup values. If ``run_at``
            is omitted, the values apply to every run of the source. The query may reference
            production tables, landing tables as ``{name}`` and the endpoint's runs as ``{runs}``.
            Rows with a null value are skipped.
        url: The request URL, with ``{column}`` placeholders for any path parameters.
        value_in: Whether the values are sent as path parameters or query parameters.
        max_concurrent: The maximum number of concurrent requests per source.
    """

    query: str
    url: str
    value_in: Literal["path", "params"] = "path"
    max_concurrent: int = 10

    def __post_init__(self) -> None:
        if self.value_in not in ("path", "params"):
            raise DeclarationError(
                f"value_in must be 'path' or 'params', not {self.value_in!r}"
            )
        if self.max_concurrent < 1:
            raise DeclarationError("max_concurrent must be at least 1")


class PagingRule(ABC):
    """Base class for custom pagination strategies. Loads always start from the first page.

    Attributes:
        request_type: The Spark SQL type of the landing table's request column.
    """

    request_type: ClassVar[str] = "string"

    def note(self, body: str) -> str:
        """Return SQL that extracts pagination metadata from a readable page's VARIANT ``body``.

        The result is stored as a string in the page index's ``link`` column.
        """
        return "NULL"

    @abstractmethod
    def scan(self, index: PageIndex, scratch: ScratchDir) -> Scan:
        """Determine the pages to load, or the failure reason, for all runs at once."""


ChainPaging = CursorPaging | NextUrlPaging
Paging = SinglePage | OffsetPaging | ChainPaging | LookupPaging | PagingRule

# Pagination strategies available to JSON definitions, keyed by ``kind``.
PAGING_KINDS: dict[str, type] = {
    "single": SinglePage,
    "offset": OffsetPaging,
    "cursor": CursorPaging,
    "next_url": NextUrlPaging,
    "lookup": LookupPaging,
}


def register_paging(name: str, rule_cls: type[PagingRule]) -> None:
    """Register a custom strategy as a paging ``kind``. Other options are passed to its constructor."""
    if PAGING_KINDS.setdefault(name, rule_cls) is not rule_cls:
        raise DeclarationError(f"the paging name {name!r} is taken")


def _validate_chain_paging(link_path: str, resume: str) -> None:
    if WILDCARD in parse_body_path(link_path):
        raise DeclarationError(f"link path {link_path!r} must lead to a single value")
    if resume not in ("reread", "skip"):
        raise DeclarationError(f"resume must be 'reread' or 'skip', not {resume!r}")
