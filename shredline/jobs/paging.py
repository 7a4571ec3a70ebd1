"""Jobs that inspect paginated runs: the response to each request and the results of page scans."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import CHARGES, PRODUCTS, TICKERS
from shredline.functions.coercion import as_int, as_str
from shredline.jobs.common import (
    read_backlog,
    for_each_endpoint,
    build_page_index,
    read_initial_watermarks,
)
from shredline.loading.reading import BacklogReader
from shredline.operators.answers import (
    REQUEST_KEYS,
    extract_records,
    parse_pages,
    records_array,
    get_latest_attempts,
    get_latest_attempts_with_counts,
    summarise_responses,
)
from shredline.operators.frames import RUN_KEYS, select
from shredline.operators.scans import PageIndex, scan_chain, scan_pages
from shredline.operators.watermarks import get_committed_watermarks
from shredline.operators.windows import with_preceding_aggregates
from shredline.plans import CursorPaging, Endpoint, NextUrlPaging, OffsetPaging
from shredline.plans.paging import ResumeMode
from shredline.sinks.folders import ScratchDir
from shredline.sources.landing import LandingZone

_PAGINATED_ENDPOINTS = (PRODUCTS, CHARGES, TICKERS)
_RESPONSE_COLUMNS = (
    "response_id",
    "source_name",
    "run_at",
    "string(request) AS request",
)


def page_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries and refetches to one response per page request, with its record count and link."""
    zone = LandingZone(spark, data_dir)

    def deduplicate_responses(endpoint: Endpoint) -> DataFrame:
        latest = get_latest_attempts_with_counts(
            summarise_responses(zone.responses(endpoint), endpoint)
        )
        return latest.selectExpr(
            *_RESPONSE_COLUMNS,
            "attempts",
            "http_status",
            "state",
            "record_count",
            "link",
        )

    return for_each_endpoint(spark, _PAGINATED_ENDPOINTS, deduplicate_responses)


def scan_offset_pages(
    spark: SparkSession, data_dir: str, paging: OffsetPaging = PRODUCTS.paging
) -> DataFrame:
    """Return the page offset, position and product id of each record in the catalogue's offset scans."""
    scratch = ScratchDir.until_exit(spark)
    ids_expr = f"transform({records_array(PRODUCTS, 'struct<id: variant>')}, record -> {as_int('record.id')})"
    pages = select(
        parse_pages(LandingZone(spark, data_dir).responses(PRODUCTS), PRODUCTS),
        "*",
        product_ids=ids_expr,
    )
    index = PageIndex.of(
        get_latest_attempts(pages.drop("body", "document")),
        scratch,
        keep=["product_ids"],
    )
    scanned_pages = index.pages.join(
        scan_pages(index, paging, scratch).pages, "response_id", "semi"
    )
    return scanned_pages.selectExpr(
        "source_name",
        "run_at",
        "request AS page_offset",
        "posexplode(product_ids) AS (position, product_id)",
    )


def scan_cursor_chain(
    spark: SparkSession, data_dir: str, paging: CursorPaging = CHARGES.paging
) -> DataFrame:
    """Return the requests in each run's cursor chain, numbered in order, and how the chain terminated."""
    scratch = ScratchDir.until_exit(spark)
    index = build_page_index(spark, data_dir, replace(CHARGES, paging=paging), scratch)
    return scan_chain(index, paging, scratch).visits.selectExpr(
        "source_name",
        "run_at",
        "page_number",
        "request AS starting_after",
        "record_count",
        "ending",
    )


def scan_next_url_chain(
    spark: SparkSession, data_dir: str, paging: NextUrlPaging = TICKERS.paging
) -> DataFrame:
    """Return the tickers of each complete run, numbered in next-URL pagination order."""
    scratch = ScratchDir.until_exit(spark)
    with BacklogReader(
        read_backlog(spark, data_dir, replace(TICKERS, paging=paging)), scratch
    ) as reader:
        numbered_pages = with_preceding_aggregates(
            scan_chain(reader.index, paging, scratch).pages,
            {"earlier_records": ("sum", "record_count")},
            by=RUN_KEYS,
            order=["page_number"],
            scratch=scratch,
            at_most=reader.index.size,
        )
        records = extract_records(
            reader.with_documents(numbered_pages),
            TICKERS,
            "struct<ticker: variant, market: variant>",
        )
        return scratch.save(
            select(
                records,
                "source_name",
                "run_at",
                record_number="coalesce(earlier_records, 0) + position",
                page_number="page_number",
                ticker=as_str("record.ticker"),
                market=as_str("record.market"),
            )
        )


def scan_chain_resume(
    spark: SparkSession, data_dir: str, resume: ResumeMode = "reread"
) -> DataFrame:
    """Return the pages each run reads when resuming from its source's committed watermark.

    ``skipped`` flags the watermark page, whose records would be lost by resuming after it. With
    ``resume="skip"`` that page is excluded.
    """
    scratch = ScratchDir.until_exit(spark)
    watermarks = read_initial_watermarks(spark, data_dir)
    page_number_expr = "page_number + 1" if resume == "skip" else "page_number"

    def scan_from_watermark(endpoint: Endpoint) -> DataFrame:
        index = build_page_index(spark, data_dir, endpoint, scratch)
        index = index.resuming_from(get_committed_watermarks(watermarks, endpoint.name))
        watermarked_index = replace(index, pages=index.pages.where("mark IS NOT NULL"))
        return select(
            scan_chain(
                watermarked_index, replace(endpoint.paging, resume=resume), scratch
            ).pages,
            "source_name",
            "run_at",
            page_number=page_number_expr,
            request="request",
            record_count="record_count",
            skipped=f"{page_number_expr} = 0",
        )

    return for_each_endpoint(spark, [CHARGES, TICKERS], scan_from_watermark)


def unreached_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent data loss: return non-empty landed pages that a successful scan never reached."""
    scratch = ScratchDir.until_exit(spark)

    def find_unreached_pages(endpoint: Endpoint) -> DataFrame:
        index = build_page_index(spark, data_dir, endpoint, scratch)
        scan = scan_pages(index, endpoint.paging, scratch)
        missed = index.pages.where("state = 'filled'").join(
            scan.pages, list(REQUEST_KEYS), "anti"
        )
        silently_missed = missed.join(
            scan.runs.where("fault IS NOT NULL"), list(RUN_KEYS), "anti"
        )
        return silently_missed.selectExpr(*_RESPONSE_COLUMNS, "record_count")

    return for_each_endpoint(spark, _PAGINATED_ENDPOINTS, find_unreached_pages)
