"""Webhook alerts for failed loads."""

import json
import logging

from shredline.loading.runner import Summary
from shredline.sources.http import RateLimitedClient, HttpConfig, Request

log = logging.getLogger(__name__)


def describe_failures(summary: Summary, max_examples: int = 20) -> str:
    """Format a summary's counts and most recent failures as text. The run log has the full list."""
    lines = [str(summary)]
    lines += [
        f"- {name} stopped: {type(error).__name__}"
        for name, error in summary.errors.items()
    ]
    if summary.failed:
        failed_df = summary.run_log().where("outcome != 'ok'")
        sorted_df = failed_df.sort(
            "run_at", "endpoint_name", "source_name", ascending=False
        )
        lines += [
            f"- {run.endpoint_name} of {run.source_name}: {run.message}"
            for run in sorted_df.take(max_examples)
        ]
    if summary.failed > max_examples:
        lines.append(f"and {summary.failed - max_examples} more in the run log")
    return "\n".join(lines)


def alert_on_failure(
    summary: Summary, webhook_url: str, http_config: HttpConfig = HttpConfig()
) -> bool:
    """Post any failures to the webhook and return whether an alert was delivered.

    An unreachable webhook is logged and does not fail the load.
    """
    if not summary.failed and not summary.errors:
        return False
    alert = {
        "title": "Loads failed",
        "level": "ERROR",
        "text": describe_failures(summary),
    }
    response = RateLimitedClient(http_config).attempts(
        Request(webhook_url, body=json.dumps(alert))
    )[-1]
    if not response.succeeded:
        log.error("the alert was not delivered: status %s", response.status)
    return response.succeeded
