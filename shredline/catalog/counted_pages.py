"""An example of a custom paging rule defined outside the core library."""

from dataclasses import dataclass

from shredline.functions.coercion import as_int
from shredline.functions.json_values import value_at
from shredline.functions.sql_text import literal
from shredline.operators.frames import RUN_KEYS, aggregate, attach, select
from shredline.operators.scans import PAGE, PageIndex, Scan
from shredline.plans import PagingRule
from shredline.plans.paths import parse_body_path
from shredline.sinks.folders import ScratchDir


@dataclass(frozen=True)
class TotalCountPaging(PagingRule):
    """Paging rule that requires a non-empty page at every page offset below the total on the first page.

    Attributes:
        page_size: The offset increment between consecutive pages.
        total_path: The path to the total count in the response body.
    """

    page_size: int
    total_path: str = "total"

    request_type = "bigint"

    def note(self, body: str) -> str:
        return as_int(value_at(body, parse_body_path(self.total_path)))

    def scan(self, index: PageIndex, scratch: ScratchDir) -> Scan:
        """Check runs for missing pages and add ``reported_total``. Pages are counted, so a huge total adds no cost."""
        total_expr = (
            "max(bigint(link)) FILTER (WHERE request = 0 AND bigint(link) >= 0)"
        )
        is_expected = f"request >= 0 AND request < reported_total AND request % {self.page_size} = 0"
        with_total = attach(
            index.pages,
            aggregate(index.pages, RUN_KEYS, reported_total=total_expr),
            RUN_KEYS,
        )
        pages = scratch.save(
            select(
                with_total,
                *PAGE,
                "reported_total",
                counts=f"{is_expected} AND state = 'filled'",
            )
        )
        runs = select(
            aggregate(
                pages,
                [*RUN_KEYS, "reported_total"],
                covered=f"count_if(counts) * {self.page_size}",
            ),
            *RUN_KEYS,
            "reported_total",
            high_water=literal(None),
            fault="""CASE
                WHEN reported_total IS NULL THEN 'the first page reports no total'
                WHEN covered < reported_total THEN 'pages are missing below the total of ' || reported_total
            END""",
        )
        valid_pages = attach(
            pages.where("counts"), runs.where("fault IS NULL"), RUN_KEYS, "semi"
        )
        return Scan(runs, select(valid_pages, *PAGE, first_position="0"))
