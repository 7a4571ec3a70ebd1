"""Command-line interface: fetch responses, load them, compact the warehouse, and show load status."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from shredline import catalog
from shredline.errors import ShredlineError
from shredline.loading import load_all, load_source
from shredline.loading.alerts import alert_on_failure
from shredline.loading.fetching import fetch_source
from shredline.loading.publishing import compact_history
from shredline.operators.frames import union_all
from shredline.operators.monitoring import summarise_freshness
from shredline.plans import Registry
from shredline.plans.declared import registry_from_json
from shredline.session import build_session
from shredline.sinks.warehouse import Warehouse
from shredline.sources.landing import LandingZone

WEBHOOK_ENV_VAR = "SHREDLINE_WEBHOOK_URL"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 if a load aborted, and 2 for a usage or configuration error.

    Rejected runs are part of normal operation: they are logged and trigger alerts, but do not affect the exit code.
    """
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "endpoint", None) and not options.source:
        parser.error("--endpoint needs --source")
    if getattr(options, "keep_versions", 1) < 1:
        parser.error("--keep-versions must be at least 1")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shredline").setLevel(logging.INFO)
    try:
        registry = catalog.REGISTRY
        if options.declarations:
            registry = registry_from_json(options.declarations.read_text("utf-8"))
        if getattr(options, "source", None):
            registry.select(options.source, options.endpoint)
        return options.command(
            SparkSession.getActiveSession() or build_session(), registry, options
        )
    except (ShredlineError, OSError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _fetch(spark: SparkSession, registry: Registry, options: argparse.Namespace) -> int:
    zone = LandingZone(spark, options.landing, options.format)
    warehouse = Warehouse(spark, options.warehouse)
    run_at = datetime.now(UTC)
    for source in (
        [options.source]
        if options.source
        else [service.name for service in registry.services]
    ):
        response_count = fetch_source(
            registry, zone, warehouse, source, options.endpoint, run_at=run_at
        )
        print(f"{source}: {response_count} responses landed")
    return 0


def _load(spark: SparkSession, registry: Registry, options: argparse.Namespace) -> int:
    zone = LandingZone(spark, options.landing, options.format)
    warehouse = Warehouse(spark, options.warehouse)
    load_kwargs = {"until": options.until, "reset": options.reset}
    if options.source:
        summary = load_source(
            registry, zone, warehouse, options.source, options.endpoint, **load_kwargs
        )
    else:
        summary = load_all(registry, zone, warehouse, **load_kwargs)
    print(summary)
    if webhook_url := os.environ.get(WEBHOOK_ENV_VAR):
        alert_on_failure(summary, webhook_url)
    return 1 if summary.errors else 0


def _compact(
    spark: SparkSession, registry: Registry, options: argparse.Namespace
) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    endpoints = [
        endpoint for service in registry.services for endpoint in service.endpoints
    ]
    for model in {
        model.name: model for endpoint in endpoints for model in endpoint.models
    }.values():
        compact_history(warehouse, model)
        for table in (warehouse.target(model), warehouse.history(model)):
            for path in table.unused_files(options.keep_versions):
                print(path)
    return 0


def _status(
    spark: SparkSession, registry: Registry, options: argparse.Namespace
) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    tables = [
        warehouse.run_log(endpoint)
        for service in registry.services
        for endpoint in service.endpoints
    ]
    run_logs = [table.read() for table in tables if table.exists()]
    if not run_logs:
        print(f"nothing has been loaded into {options.warehouse}")
        return 0
    freshness_df = summarise_freshness(union_all(run_logs))
    freshness_df.sort("failures_since", "last_run_at", ascending=False).show(
        options.rows, truncate=False
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse", required=True, help="folder of the production tables"
    )
    common.add_argument(
        "--declarations", type=Path, help="JSON file of services (default: the catalog)"
    )
    landing = argparse.ArgumentParser(add_help=False, parents=[common])
    landing.add_argument(
        "--landing", required=True, help="folder of the landed responses"
    )
    landing.add_argument(
        "--format", choices=["parquet", "json"], default="parquet", help="their format"
    )
    landing.add_argument("-s", "--source", help="only this service or account")
    landing.add_argument("-e", "--endpoint", help="only this endpoint of the source")

    parser = argparse.ArgumentParser(prog="shredline", description=__doc__)
    commands = parser.add_subparsers(required=True)
    fetch = commands.add_parser(
        "fetch", parents=[landing], help="ask live services and land their responses"
    )
    fetch.set_defaults(command=_fetch)
    load = commands.add_parser(
        "load",
        parents=[landing],
        help="publish runs that are new or have new responses",
    )
    load.add_argument(
        "--until", type=datetime.fromisoformat, help="leave later runs for another load"
    )
    load.add_argument(
        "--reset", action="store_true", help="rebuild the tables from all landed runs"
    )
    load.set_defaults(command=_load)
    compact = commands.add_parser(
        "compact", parents=[common], help="shrink the histories and list unused files"
    )
    compact.add_argument(
        "--keep-versions",
        type=int,
        default=1,
        help="how many states of a table count as in use",
    )
    compact.set_defaults(command=_compact)
    status = commands.add_parser(
        "status", parents=[common], help="show the sources, failing ones first"
    )
    status.add_argument("--rows", type=int, default=20, help="how many to show")
    status.set_defaults(command=_status)
    return parser
