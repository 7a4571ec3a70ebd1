"""A billing service with three-level nested invoices, and transactions reconciled against their items."""

from shredline.plans import Endpoint, Field, Landing, Model, Service, fields

_LINE_PATH = "root.invoice_line_items[*]"
_PAYMENT_PATH = f"{_LINE_PATH}.transactions[*]"
_INVOICE_ID_FIELD = Field("invoice_id", "int", "root.invoice_id", key=True)
_LINE_ID_FIELD = Field("line_item_id", "int", f"{_LINE_PATH}.line_item_id", key=True)

INVOICE = Model(
    "invoices",
    [
        _INVOICE_ID_FIELD,
        *fields("str", "invoice_date customer_name"),
        *fields("float", "total_amount"),
    ],
)

EXACT_INVOICE = Model(
    "invoices",
    [
        _INVOICE_ID_FIELD,
        *fields("date", "invoice_date"),
        *fields("str", "customer_name"),
        *fields("decimal(18,2)", "total_amount"),
    ],
)

INVOICE_LINE = Model(
    "invoice_lines",
    [
        _INVOICE_ID_FIELD,
        _LINE_ID_FIELD,
        *fields("int", "quantity", under=_LINE_PATH),
        *fields("str", "product_name", under=_LINE_PATH),
        *fields("float", "unit_price", under=_LINE_PATH),
    ],
)

INVOICE_PAYMENT = Model(
    "invoice_payments",
    [
        _INVOICE_ID_FIELD,
        _LINE_ID_FIELD,
        Field("txn_id", "int", f"{_PAYMENT_PATH}.txn_id", key=True),
        *fields("str", "txn_date payment_method", under=_PAYMENT_PATH),
        *fields("float", "txn_amount", under=_PAYMENT_PATH),
    ],
)

ITEM_TOTALS_AUDIT_SQL = """
    SELECT coalesce(every(total_cents = item_cents), false) AS item_amount_matches_transaction
    FROM (
        SELECT t.total_cents, sum(CAST(i.unit_price_cents AS decimal(38, 0))) AS item_cents
        FROM {table} AS t
        JOIN stage_transaction_items AS i ON i.transaction_id = t.id
        GROUP BY t.id, t.total_cents
    )
"""

TRANSACTION = Model(
    "transactions",
    [
        Field("id", "int", "root.id", key=True),
        *fields("int", "total_cents"),
        *fields("str", "customer_id created_at"),
    ],
    audit=ITEM_TOTALS_AUDIT_SQL,
)

TRANSACTION_ITEM = Model(
    "transaction_items",
    [
        Field("transaction_id", "int", "root.id", key=True),
        Field("item_id", "int", "root.items[*].id", key=True),
        *fields("int", "quantity unit_price_cents", under="root.items[*]"),
        *fields("str", "product_sku", under="root.items[*]"),
    ],
)


def _endpoint(name: str, *models: Model) -> Endpoint:
    """Build an endpoint that uses the shared landing table and reads records from the JSON key ``name``."""
    return Endpoint(
        name, models, Landing("billing_responses", endpoint_name=name), entrypoint=name
    )


SERVICE = Service(
    "billing",
    [
        _endpoint("invoices", INVOICE, INVOICE_LINE, INVOICE_PAYMENT),
        _endpoint("transactions", TRANSACTION, TRANSACTION_ITEM),
    ],
    base_url="https://billing.example",
    sources=["billing-main"],
)
