"""Stream-stream join of input rows with lookup responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shredline.functions.sql_text import column_list
from shredline.operators.answers import parse_pages
from shredline.operators.frames import RUN_KEYS, select
from shredline.operators.scans import lookup_responses, lookup_url
from shredline.operators.shred import IS_VALID, shred
from shredline.plans import Endpoint, Model


def match_lookups(
    inputs: DataFrame,
    responses: DataFrame,
    endpoint: Endpoint,
    model: Model,
    lookup_columns: Sequence[str],
    *,
    num_salts: int = 4,
    retention: str | None = None,
) -> DataFrame:
    """Join each streaming input row to every valid response to its request.

    Either side may arrive first. The output adds ``response_id`` and ``found``, a struct of
    the model's columns, to the input columns.

    Args:
        inputs: A stream of rows with ``source_name``, ``run_at`` and the values to look up.
        responses: A stream of responses. Duplicates and other endpoints' responses are dropped.
        endpoint: The lookup endpoint.
        model: The model to extract from each response.
        lookup_columns: The input columns used to build the request URL.
        num_salts: The number of salted join keys per request. Each response is replicated this
            many times, so that a skewed key does not overload one partition's state store.
        retention: The watermark delay on ``run_at``, such as ``"30 days"``. If omitted, late rows
            are never dropped and state is never evicted.
    """
    pages = parse_pages(lookup_responses(responses, endpoint.paging), endpoint)
    shredded_df = shred(pages, endpoint, model, keep=["request"])
    dedup_keys = [*RUN_KEYS, "response_id", "etl_child_positions"]
    results_df = select(
        shredded_df.where(IS_VALID),
        *dedup_keys,
        "request",
        found=f"struct({column_list(model.columns)})",
    )
    if retention:
        inputs = inputs.withWatermark("run_at", retention)
        results_df = results_df.withWatermark("run_at", retention)
    salted_inputs_df = select(
        inputs,
        "*",
        _request=lookup_url(endpoint.paging, list(lookup_columns)),
        _salt=f"pmod(hash(*), {num_salts})",
    )
    salted_results_df = select(
        results_df.dropDuplicates(dedup_keys),
        *RUN_KEYS,
        "response_id",
        "found",
        _request="request",
        _salt=f"explode(sequence(0, {num_salts - 1}))",
    )
    return salted_inputs_df.join(
        salted_results_df, [*RUN_KEYS, "_request", "_salt"]
    ).drop("_request", "_salt")
