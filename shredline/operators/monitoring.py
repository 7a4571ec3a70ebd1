"""Monitoring and alerting reports built from run logs and landed responses."""

from pyspark.sql import DataFrame

from shredline.functions.times import to_utc_date
from shredline.operators.answers import (
    REQUEST_KEYS,
    is_unreadable,
    request_key,
    summarise_responses,
)
from shredline.operators.frames import RUN_KEYS, aggregate, attach, select
from shredline.plans import Endpoint

_SOURCE_KEYS = ["endpoint_name", "source_name"]


def summarise_days(run_log_df: DataFrame) -> DataFrame:
    """Count successful and failed runs per endpoint and UTC day, with each source's latest failure reason.

    Runs are pre-aggregated to one row per source and day before the failures are collected.
    """
    per_source_df = aggregate(
        select(run_log_df, "*", run_day=to_utc_date("run_at")),
        [*_SOURCE_KEYS, "run_day"],
        succeeded="count_if(outcome = 'ok')",
        failed="count_if(outcome != 'ok')",
        reason="max_by(outcome, run_at) FILTER (WHERE outcome != 'ok')",
    )
    return aggregate(
        per_source_df,
        ["endpoint_name", "run_day"],
        succeeded="sum(succeeded)",
        failed="sum(failed)",
        failures="""transform(
            sort_array(collect_list(struct(source_name, reason)) FILTER (WHERE failed > 0)),
            failure -> concat(failure.source_name, ': ', failure.reason)
        )""",
        alert="sum(failed) > 0",
    )


def summarise_freshness(run_log_df: DataFrame) -> DataFrame:
    """Report the latest run, latest published run and failures since then, per endpoint and source."""
    per_source_df = aggregate(
        run_log_df,
        _SOURCE_KEYS,
        runs="count(*)",
        last_run_at="max(run_at)",
        last_outcome="max_by(outcome, run_at)",
        last_ok_at="max(run_at) FILTER (WHERE outcome = 'ok')",
    )
    failures_df = attach(
        run_log_df.where("outcome != 'ok'"),
        per_source_df.where("last_outcome != 'ok'"),
        _SOURCE_KEYS,
    )
    recent_failures_df = aggregate(
        failures_df.where("last_ok_at IS NULL OR run_at > last_ok_at"),
        _SOURCE_KEYS,
        failures_since="count(*)",
    )
    return per_source_df.join(recent_failures_df, _SOURCE_KEYS, "left").fillna(
        0, ["failures_since"]
    )


def recovery_by_status(responses_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Report how often retries succeeded after an unreadable response, per ``http_status``.

    A null status indicates a timeout, and a success status indicates a malformed body. An empty
    page, such as status 400 at the end of pagination, does not count as a failure.

    Returns:
        The number of failed ``attempts`` with that status, the ``requests`` affected, how many
        were then ``retried``, and how many ``recovered`` (ended with a readable response).
    """
    attempts_df = select(
        summarise_responses(responses_df, endpoint),
        *RUN_KEYS,
        "response_id",
        "http_status",
        request_key=request_key("request"),
        failed=is_unreadable(endpoint),
    )
    per_status_df = aggregate(
        attempts_df,
        [*REQUEST_KEYS, "http_status", "failed"],
        attempts="count(DISTINCT response_id)",
        first_id="min(response_id)",
        last_id="max(response_id)",
    )
    last_attempt_expr = (
        f"max(struct(last_id, failed)) OVER (PARTITION BY {', '.join(REQUEST_KEYS)})"
    )
    return aggregate(
        select(per_status_df, "*", ending=last_attempt_expr).where("failed"),
        ["http_status"],
        attempts="sum(attempts)",
        requests="count(*)",
        retried="count_if(ending.last_id > first_id)",
        recovered="count_if(NOT ending.failed)",
    )


def summarise_landing_latency(responses_df: DataFrame) -> DataFrame:
    """Build a cumulative histogram of ``runs`` fully landed ``within_hours`` of 1, 2, 4, etc., covering all runs."""
    latencies_df = aggregate(
        responses_df,
        RUN_KEYS,
        micros="unix_micros(max(landed_at)) - unix_micros(run_at)",
    )
    full_hours = "(greatest(micros, 1) - 1) div 3600000000"
    buckets_df = select(
        latencies_df, doublings=f"IF({full_hours} = 0, 0, length(bin({full_hours})))"
    )
    counts_df = aggregate(buckets_df, ["doublings"], runs="count(*)")
    histogram_df = aggregate(
        counts_df, [], counts="collect_list(struct(*))", most="max(doublings)"
    )
    return select(
        select(histogram_df, "counts", step="explode(sequence(0, most))"),
        within_hours="shiftleft(1L, step)",
        runs="aggregate(counts, 0L, (total, each) -> total + IF(each.doublings <= step, each.runs, 0))",
    )
