"""Validation reports: every error, the first error of a run, and errors by column."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shredline.catalog import CHARGES, INVOICES, LISTINGS, PRODUCTS, TICKERS
from shredline.catalog.shop import REVIEW
from shredline.jobs.common import (
    for_each_endpoint,
    for_each_model,
    compute_from_delivery,
    read_model_rows,
    with_model_name,
)
from shredline.loading.reading import ScanOutput
from shredline.operators.frames import RUN_KEYS, aggregate, select, union_all
from shredline.operators.profiling import count_column_errors
from shredline.operators.shred import IS_VALID, VALUE_ERRORS
from shredline.plans import Endpoint, Field, Model

_POSITION_COLUMNS = (
    "etl_position AS position",
    "coalesce(get(etl_child_positions, 0), -1) AS child_position",
)

INVOICE_CODE = Model("invoice_codes", [Field("code", "str", "root.code", max_length=3)])
REVIEW_RULES = {
    "rating": {"rating_range": "rating BETWEEN 1 AND 5"},
    "comment": {"comment_not_blank": "trim(comment) != ''"},
    "reviewer_email": {"email_has_at": "contains(reviewer_email, '@')"},
}


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every validation error in the paginated endpoints, with its position in the response."""

    def explode_errors(df: DataFrame, _: Model) -> DataFrame:
        return df.selectExpr("response_id", *_POSITION_COLUMNS, "inline(etl_errors)")

    return _check_all_rows(
        spark, data_dir, [PRODUCTS, CHARGES, TICKERS], explode_errors
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing values and type mismatches per column for every listing endpoint's models."""
    return _check_all_rows(spark, data_dir, LISTINGS, count_column_errors)


def first_validation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first invalid row of each catalogue run in read order, with all of its errors.

    Within a record, reviews sort first because a product is complete only after its reviews are read.
    """

    def find_first_errors(scan_output: ScanOutput) -> DataFrame:
        invalid_rows = union_all(
            with_model_name(
                scan_output.rows(model).where(f"NOT {IS_VALID}"), model
            ).selectExpr(
                *RUN_KEYS,
                "model",
                "etl_request AS page_offset",
                *_POSITION_COLUMNS,
                "transform(etl_errors, e -> concat(e.column_name, ': ', e.error)) AS errors",
            )
            for model in scan_output.endpoint.models
        )
        errors_by_run = aggregate(
            invalid_rows,
            RUN_KEYS,
            first="""min_by(
                struct(model, page_offset, position, child_position, errors),
                struct(page_offset, position, child_position = -1, child_position)
            )""",
            invalid_rows="count(*)",
        )
        return errors_by_run.select("source_name", "run_at", "first.*", "invalid_rows")

    return compute_from_delivery(
        spark, data_dir, PRODUCTS.without_texts(), find_first_errors
    )


def validate_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each invoice code against its maximum length. Longer codes are rejected, not truncated."""
    return select(
        read_model_rows(spark, data_dir, INVOICES, INVOICE_CODE),
        "response_id",
        position="etl_position",
        code="code",
        code_length="char_length(code)",
        error="get(etl_errors, 0).error",
    )


def validate_custom_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Mapping[str, Mapping[str, str]] = REVIEW_RULES,
) -> DataFrame:
    """Return one row per custom rule violation for product reviews that pass type validation."""
    reviews = read_model_rows(spark, data_dir, PRODUCTS, REVIEW.with_rules(rules))
    errors = reviews.selectExpr(
        "response_id",
        *_POSITION_COLUMNS,
        "explode(etl_errors.error) AS rule",
        *REVIEW.keys,
    )
    return errors.where(f"rule NOT IN {VALUE_ERRORS}")


def _check_all_rows(
    spark: SparkSession,
    data_dir: str,
    endpoints: Iterable[Endpoint],
    report: Callable[[DataFrame, Model], DataFrame],
) -> DataFrame:
    """Apply ``report`` to each model's rows from all responses, including those no scan reaches."""

    def build_endpoint_report(endpoint: Endpoint) -> DataFrame:
        return for_each_model(spark, data_dir, endpoint.without_texts(), report)

    return for_each_endpoint(spark, endpoints, build_endpoint_report).drop(
        "endpoint_name"
    )
