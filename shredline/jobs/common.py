"""Shared setup and read helpers for jobs."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shredline.functions.sql_text import literal, schema_ddl
from shredline.loading.reading import Backlog, ScanOutput, BacklogReader
from shredline.loading.staging import Stage, stage_backlog
from shredline.operators.answers import (
    transform_latest_responses,
    parse_latest_responses,
    parse_pages,
    get_latest_attempts,
    summarise_responses,
    with_copy_numbers,
)
from shredline.operators.frames import RUN_KEYS, cached, union_all
from shredline.operators.scans import PageIndex
from shredline.operators.shred import shred, shred_latest_responses
from shredline.operators.watermarks import WATERMARK_COLUMNS
from shredline.plans import Endpoint, Model
from shredline.session import run_concurrently
from shredline.sinks.folders import ScratchDir
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone


def read_backlog(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> Backlog:
    """Return all landed runs of an endpoint."""
    return Backlog.landed_in(LandingZone(spark, data_dir), endpoint)


def read_parsed_responses(
    spark: SparkSession, data_dir: str, endpoint: Endpoint
) -> DataFrame:
    """Parse the latest response to each of an endpoint's requests, even if no scan reaches it."""
    return parse_latest_responses(
        LandingZone(spark, data_dir).responses(endpoint), endpoint
    )


def read_model_rows(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, model: Model
) -> DataFrame:
    """Read a model's rows from the latest responses without shuffling bodies. Suits narrow projections."""
    return shred_latest_responses(
        LandingZone(spark, data_dir).responses(endpoint), endpoint, model
    )


def build_page_index(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, scratch: ScratchDir
) -> PageIndex:
    """Build an endpoint's page index without shuffling response bodies, for jobs that need no records."""
    responses = LandingZone(spark, data_dir).responses(endpoint)
    return PageIndex.of(
        get_latest_attempts(summarise_responses(responses, endpoint)), scratch
    )


def stage_endpoint(spark: SparkSession, data_dir: str, endpoint: Endpoint) -> Stage:
    """Stage and audit all runs of an endpoint without publishing them."""
    return stage_backlog(
        read_backlog(spark, data_dir, endpoint), ScratchDir.until_exit(spark)
    )


def compute_from_delivery(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    compute: Callable[[ScanOutput], DataFrame],
) -> DataFrame:
    """Scan an endpoint's runs and materialize the result of ``compute`` while the pages are cached."""
    scratch = ScratchDir.until_exit(spark)
    with BacklogReader(read_backlog(spark, data_dir, endpoint), scratch) as reader:
        return scratch.save(compute(reader.deliver()))


def for_each_endpoint(
    spark: SparkSession,
    endpoints: Iterable[Endpoint],
    compute: Callable[[Endpoint], DataFrame],
) -> DataFrame:
    """Run ``compute`` concurrently per endpoint and union the results, prepending ``endpoint_name``."""

    def compute_for_endpoint(endpoint: Endpoint) -> DataFrame:
        return compute(endpoint).selectExpr(
            f"{literal(endpoint.name)} AS endpoint_name", "*"
        )

    return union_all(
        run_concurrently(
            spark, [partial(compute_for_endpoint, endpoint) for endpoint in endpoints]
        )
    )


def for_each_model(
    spark: SparkSession,
    data_dir: str,
    endpoint: Endpoint,
    compute: Callable[[DataFrame, Model], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to each model's rows from the latest responses and union the results.

    Response bodies are parsed once and never shuffled.
    """
    responses = LandingZone(spark, data_dir).responses(endpoint)
    pages = parse_pages(with_copy_numbers(responses), endpoint).select(
        *RUN_KEYS, "response_id", "etl_copy", "document"
    )

    def compute_for_model(model: Model) -> DataFrame:
        model_df = transform_latest_responses(
            responses, lambda _: shred(pages, endpoint, model, ["etl_copy"])
        )
        return with_model_name(compute(model_df, model), model)

    results = union_all(map(compute_for_model, endpoint.models))
    if len(endpoint.models) == 1:
        return results
    with cached(pages):
        return ScratchDir.until_exit(spark).save(results)


def with_model_name(df: DataFrame, model: Model) -> DataFrame:
    """Prepend a ``model`` column containing the model name."""
    return df.selectExpr(f"{literal(model.name)} AS model", "*")


def read_initial_target(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    """Read the snapshot of a model's target table from before the first landed run."""
    return LandingZone(spark, data_dir).table(f"published_{model.name}")


def read_initial_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of the watermark table from before the first landed run."""
    return LandingZone(spark, data_dir).table(
        "api_watermark", schema_ddl(WATERMARK_COLUMNS)
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *models: Model, watermarks: bool = False
) -> Warehouse:
    """Create a warehouse seeded with the models' initial target tables and, optionally, watermarks."""
    warehouse = Warehouse.fresh(spark)
    seed_tasks = [
        partial(
            warehouse.target(model).overwrite,
            read_initial_target(spark, data_dir, model),
        )
        for model in models
    ]
    if watermarks:
        seed_tasks.append(
            partial(
                warehouse.watermarks().overwrite,
                read_initial_watermarks(spark, data_dir),
            )
        )
    run_concurrently(spark, seed_tasks)
    return warehouse


def read_target(warehouse: Warehouse, model: Model, *extra_columns: str) -> DataFrame:
    """Read a target table's model columns, any extra columns, and its load timestamps."""
    columns = [*model.columns, *extra_columns, "etl_created_at", "etl_updated_at"]
    return warehouse.target(model).read().select(*columns)
