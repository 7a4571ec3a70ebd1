"""Standalone shredding jobs: nested objects, lists, JSON columns, row hashes and conversions."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredline.catalog import CHARGES, INVOICES
from shredline.catalog.payments import CHARGE
from shredline.functions.hashing import row_hash_input, to_hex
from shredline.functions.naming import ascii_lower
from shredline.functions.sql_text import literal
from shredline.jobs.common import read_parsed_responses, read_model_rows
from shredline.operators.frames import select
from shredline.operators.shred import prepare_for_stage, shred, shred_column, valid_rows
from shredline.plans import Field, Model, fields
from shredline.sinks.folders import ScratchDir
from shredline.sources.landing import LandingZone

_RECORD_COLUMNS = ("response_id", "etl_position AS position")
_CARD_PATH = "root.payment_method_details.card"

CARD = Model(
    "cards",
    [
        *fields(
            "str",
            "brand last4 network country funding",
            under=_CARD_PATH,
            optional=True,
        ),
        *fields("int", "exp_month exp_year", under=_CARD_PATH, optional=True),
    ],
)
LINE_LABELS = Model(
    "line_labels",
    [
        Field("invoice_id", "int", "root.invoice_id"),
        Field("labels", "list", "root.invoice_line_items[*].labels[*]", optional=True),
    ],
)
EVENT_PROPS = Model("event_props", [Field("k", "int", "root.k")])


def shred_object_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each charge's card. All fields come from one nested object, so charges without it yield no row."""
    cards = read_model_rows(spark, data_dir, CHARGES, CARD)
    return cards.selectExpr(*_RECORD_COLUMNS, *CARD.columns)


def shred_scalar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice line, with its labels serialised as JSON instead of exploded."""
    lines = read_model_rows(spark, data_dir, INVOICES, LINE_LABELS)
    return lines.selectExpr(
        *_RECORD_COLUMNS,
        "etl_child_positions[0] AS line_position",
        *LINE_LABELS.columns,
    )


def shred_event_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the integer ``k`` from each event's JSON properties, reporting the error if that fails."""
    events = LandingZone(spark, data_dir).table(
        "events", "event_id bigint, props string"
    )
    shredded = shred_column(events, "props", EVENT_PROPS, keep=["event_id"])
    error_expr = "IF(etl_malformed, 'malformed', get(etl_errors, 0).error)"
    return select(shredded, "event_id", "k", error=error_expr)


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change-detection hash and its input string for each valid charge."""
    charges = valid_rows(
        read_parsed_responses(spark, data_dir, CHARGES), CHARGES, CHARGE
    )
    hash_inputs = charges.selectExpr(
        *_RECORD_COLUMNS, "id", f"{row_hash_input(CHARGE)} AS hash_text"
    )
    return select(hash_inputs, "*", row_hash="md5(hash_text)")


def tidy_personal_fields(charges: DataFrame) -> DataFrame:
    """Normalise each charge's currency and receipt email, and redact its phone number."""
    return charges.withColumns(
        {
            "currency": F.expr(ascii_lower("currency")),
            "receipt_email": F.expr(ascii_lower("trim(receipt_email)")),
            "billing_details_phone": F.expr(literal(None)),
        }
    )


def convert_before_stage(
    spark: SparkSession,
    data_dir: str,
    convert: Callable[[DataFrame], DataFrame] = tidy_personal_fields,
) -> DataFrame:
    """Apply ``convert`` to valid charges and stage them. Row hashes reflect the original source values."""
    model = replace(CHARGE, convert=convert)
    charges = shred(read_parsed_responses(spark, data_dir, CHARGES), CHARGES, model)
    rows = prepare_for_stage(charges, model, keep_invalid=False)
    return (
        ScratchDir.until_exit(spark)
        .save(rows, model.stage_name)
        .selectExpr(
            *_RECORD_COLUMNS,
            "id",
            "currency",
            "receipt_email",
            "billing_details_phone",
            f"{to_hex('etl_row_hash')} AS row_hash",
        )
    )
