"""A cursor-paginated payments service whose deeply nested charges are flattened into one wide table."""

from shredline.plans import (
    BearerAuth,
    CursorPaging,
    Endpoint,
    Field,
    Landing,
    Model,
    Service,
    fields,
)


def _nested_fields(column_type: str, names: str, parent_path: str) -> list[Field]:
    """Build optional fields for a nested object, prefixing each name with the object's path."""
    prefix = parent_path.replace(".", "_") + "_"
    return fields(
        column_type, names, under=f"root.{parent_path}", prefix=prefix, optional=True
    )


CHARGE = Model(
    "charges",
    [
        Field("id", "str", "root.id", key=True),
        Field("object_type", "str", "root.object"),
        *fields("str", "currency status"),
        *fields("int", "amount amount_captured amount_refunded created"),
        *fields("bool", "captured disputed livemode paid refunded"),
        *fields(
            "str", "balance_transaction calculated_statement_descriptor", optional=True
        ),
        *fields("str", "customer description payment_method", optional=True),
        *fields("str", "receipt_email receipt_url", optional=True),
        *fields(
            "str",
            "city country line1 line2 postal_code state",
            under="root.billing_details.address",
            prefix="billing_details_",
            optional=True,
        ),
        *_nested_fields("str", "email name phone tax_id", "billing_details"),
        *_nested_fields(
            "str", "network_status risk_level seller_message type", "outcome"
        ),
        *_nested_fields("str", "type", "payment_method_details"),
        *_nested_fields(
            "str", "brand last4 network country funding", "payment_method_details.card"
        ),
        *_nested_fields("str", "id brand last4 country funding", "source"),
        *_nested_fields("int", "risk_score", "outcome"),
        *_nested_fields("int", "exp_month exp_year", "payment_method_details.card"),
        *_nested_fields("int", "exp_month exp_year", "source"),
    ],
)

SERVICE = Service(
    "payments",
    [
        Endpoint(
            "charges",
            [CHARGE],
            Landing("charge_pages", request_column="starting_after"),
        )
    ],
    base_url="https://pay.example",
    sources=["pay-main"],
    entrypoint="data",
    paging=CursorPaging(link_path="data[-1].id", cursor_param="starting_after"),
    auth=BearerAuth("PAYMENTS_TOKEN"),
)
