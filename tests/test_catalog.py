"""Check the rows shredded from one synthetic record per catalog endpoint against hand-written expected rows."""

from datetime import UTC, datetime

import pytest

from shredline import catalog
from shredline.catalog.bookings import BOOKINGS
from shredline.operators.shred import shred_column

pytestmark = pytest.mark.usefixtures("interpreted")

ENDPOINTS = [*catalog.LISTINGS, catalog.LOOKUPS_BY_PATH, BOOKINGS]
JAN_2, JAN_3, JAN_4 = (datetime(2025, 1, day, tzinfo=UTC) for day in (2, 3, 4))

SAMPLE_RECORDS = {
    "posts": '{"id": 1, "userId": 2, "title": "t", "body": "b"}',
    "characters": '{"id": "1", "name": "n", "status": "st", "species": "sp"}',
    "weather": """{"lat": 1, "lon": 2, "timezone": "tz", "timezone_offset": 3,
        "current": {"dt": 4, "sunrise": 5, "sunset": 6, "pressure": 7, "humidity": 8, "clouds": 9, "visibility": 10,
            "wind_deg": 11, "temp": 12, "feels_like": 13, "dew_point": 14, "uvi": 15, "wind_speed": 16,
            "weather": [{"id": 17, "main": "m", "description": "d", "icon": "i"}, {"id": 0}]},
        "minutely": [{"dt": 18, "precipitation": 19}],
        "hourly": [{"dt": 20, "temp": 21, "feels_like": 22, "dew_point": 23, "uvi": 24, "wind_speed": 25,
            "wind_gust": 26, "pop": 27, "pressure": 28, "humidity": 29, "clouds": 30, "visibility": 31, "wind_deg": 32,
            "weather": [{"id": 33, "main": "hm", "description": "hd"}]}],
        "daily": [{"dt": 34, "sunrise": 35, "sunset": 36, "moonrise": 37, "moonset": 38, "pressure": 39, "humidity": 40,
            "wind_deg": 41, "clouds": 42, "moon_phase": 43, "dew_point": 44, "wind_speed": 45, "wind_gust": 46,
            "pop": 47, "uvi": 48, "rain": 49, "snow": 50, "summary": "s",
            "temp": {"day": 51, "min": 52, "max": 53, "night": 54, "eve": 55, "morn": 56},
            "feels_like": {"day": 57, "night": 58, "eve": 59, "morn": 60},
            "weather": [{"id": 61, "main": "dm", "description": "dd"}]}]}""",
    "invoices": """{"invoice_id": 1, "invoice_date": "d", "customer_name": "c", "total_amount": 2.5,
        "invoice_line_items": [{"line_item_id": 3, "quantity": 4, "product_name": "p", "unit_price": 5.5,
            "transactions": [{"txn_id": 6, "txn_date": "td", "payment_method": "m", "txn_amount": 7.5}]}]}""",
    "transactions": """{"id": 1, "total_cents": 2, "customer_id": "c", "created_at": "at",
        "items": [{"id": 3, "quantity": 4, "unit_price_cents": 5, "product_sku": "s"}]}""",
    "products": """{"id": 1, "stock": 2, "weight": 3, "minimumOrderQuantity": 4, "title": "t", "description": "d",
        "category": "c", "sku": "s", "warrantyInformation": "w", "shippingInformation": "sh", "availabilityStatus": "a",
        "returnPolicy": "r", "thumbnail": "th", "brand": "b", "price": 5, "discountPercentage": 6, "rating": 7,
        "dimensions": {"width": 8, "height": 9, "depth": 10}, "tags": ["x","y"], "images": [],
        "meta": {"barcode": "bc", "qrCode": "qr", "createdAt": "2025-01-02", "updatedAt": "2025-01-03"},
        "reviews": [{"rating": 11, "reviewerName": "n", "comment": "co", "reviewerEmail": "e",
            "date": "2025-01-04"}]}""",
    "charges": """{"id": "i", "object": "o", "currency": "c", "status": "s", "amount": 1, "amount_captured": 2,
        "amount_refunded": 3, "created": 4, "captured": true, "disputed": false, "livemode": true, "paid": false,
        "refunded": true, "balance_transaction": "bt", "calculated_statement_descriptor": "sd", "customer": "cu",
        "description": "d", "payment_method": "pm", "receipt_email": "re", "receipt_url": "ru",
        "billing_details": {"email": "e", "name": "n", "phone": "p", "tax_id": "t", "address":
            {"city": "ci", "country": "co", "line1": "l1", "line2": "l2", "postal_code": "pc", "state": "st"}},
        "outcome": {"network_status": "ns", "risk_level": "rl", "seller_message": "sm", "type": "ot", "risk_score": 5},
        "payment_method_details": {"type": "pt", "card": {"brand": "cb", "last4": "c4", "network": "cn",
            "country": "cc", "funding": "cf", "exp_month": 6, "exp_year": 7}},
        "source": {"id": "si", "brand": "sb", "last4": "s4", "country": "sc", "funding": "sf", "exp_month": 8,
            "exp_year": 9}}""",
    "tickers": """{"ticker": "t", "market": "m", "locale": "l", "active": true, "cik": "c", "composite_figi": "cf",
        "currency_name": "cn", "name": "n", "primary_exchange": "p", "share_class_figi": "s", "type": "ty",
        "last_updated_utc": "2025-01-02T00:00:00Z"}""",
    "lookups_by_path": '{"result": {"id": 1, "ip": "i", "country": "co", "city": "ci"}}',
    "bookings": """{"id": 1, "price_cents": 2, "paid_cents": 3, "account": "a", "status": "s",
        "booked_at": "2025-01-02", "client_ip": "i", "note": "n"}""",
}

# Expected values per model: (key columns, other required columns, optional columns).
EXPECTED_ROWS = {
    "posts": (dict(id=1), dict(user_id=2, title="t", body="b"), {}),
    "characters": (dict(id=1), dict(name="n", status="st", species="sp"), {}),
    "weather_current": (
        dict(latitude=1, longitude=2, current_dt=4),
        {},
        dict(
            timezone="tz",
            timezone_offset=3,
            current_sunrise=5,
            current_sunset=6,
            current_pressure=7,
        )
        | dict(
            current_humidity=8,
            current_clouds=9,
            current_visibility=10,
            current_wind_deg=11,
            current_temp=12,
        )
        | dict(
            current_feels_like=13,
            current_dew_point=14,
            current_uvi=15,
            current_wind_speed=16,
        )
        | dict(
            current_weather_id=17,
            current_weather_main="m",
            current_weather_description="d",
        )
        | dict(current_weather_icon="i"),
    ),
    "weather_minutely": (
        dict(latitude=1, longitude=2, minute_dt=18),
        {},
        dict(precipitation=19),
    ),
    "weather_hourly": (
        dict(latitude=1, longitude=2, hourly_dt=20),
        {},
        dict(
            temp=21,
            feels_like=22,
            dew_point=23,
            uvi=24,
            wind_speed=25,
            wind_gust=26,
            pop=27,
            pressure=28,
        )
        | dict(humidity=29, clouds=30, visibility=31, wind_deg=32)
        | dict(weather_id=33, weather_main="hm", weather_description="hd"),
    ),
    "weather_daily": (
        dict(latitude=1, longitude=2, daily_dt=34),
        {},
        dict(
            sunrise=35,
            sunset=36,
            moonrise=37,
            moonset=38,
            pressure=39,
            humidity=40,
            wind_deg=41,
            clouds=42,
        )
        | dict(
            moon_phase=43,
            dew_point=44,
            wind_speed=45,
            wind_gust=46,
            pop=47,
            uvi=48,
            rain=49,
            snow=50,
            summary="s",
        )
        | dict(
            temp_day=51,
            temp_min=52,
            temp_max=53,
            temp_night=54,
            temp_eve=55,
            temp_morn=56,
        )
        | dict(
            feels_like_day=57,
            feels_like_night=58,
            feels_like_eve=59,
            feels_like_morn=60,
        )
        | dict(weather_id=61, weather_main="dm", weather_description="dd"),
    ),
    "invoices": (
        dict(invoice_id=1),
        dict(invoice_date="d", customer_name="c", total_amount=2.5),
        {},
    ),
    "invoice_lines": (
        dict(invoice_id=1, line_item_id=3),
        dict(quantity=4, product_name="p", unit_price=5.5),
        {},
    ),
    "invoice_payments": (
        dict(invoice_id=1, line_item_id=3, txn_id=6),
        dict(txn_date="td", payment_method="m", txn_amount=7.5),
        {},
    ),
    "transactions": (
        dict(id=1),
        dict(total_cents=2, customer_id="c", created_at="at"),
        {},
    ),
    "transaction_items": (
        dict(transaction_id=1, item_id=3),
        dict(quantity=4, unit_price_cents=5, product_sku="s"),
        {},
    ),
    "products": (
        dict(id=1),
        dict(
            stock=2,
            weight=3,
            minimum_order_quantity=4,
            title="t",
            description="d",
            category="c",
            sku="s",
        )
        | dict(
            warranty_information="w",
            shipping_information="sh",
            availability_status="a",
            return_policy="r",
        )
        | dict(
            thumbnail="th",
            price=5,
            discount_percentage=6,
            rating=7,
            tags='["x", "y"]',
            images="[]",
        )
        | dict(dimensions_width=8, dimensions_height=9, dimensions_depth=10)
        | dict(barcode="bc", qr_code="qr", created_at=JAN_2, updated_at=JAN_3),
        dict(brand="b"),
    ),
    "reviews": (
        dict(product_id=1, reviewer_name="n"),
        dict(rating=11, comment="co", reviewer_email="e", date=JAN_4),
        {},
    ),
    "charges": (
        dict(id="i"),
        dict(
            object_type="o",
            currency="c",
            status="s",
            amount=1,
            amount_captured=2,
            amount_refunded=3,
            created=4,
        )
        | dict(captured=True, disputed=False, livemode=True, paid=False, refunded=True),
        dict(
            balance_transaction="bt",
            calculated_statement_descriptor="sd",
            customer="cu",
            description="d",
        )
        | dict(payment_method="pm", receipt_email="re", receipt_url="ru")
        | dict(
            billing_details_email="e",
            billing_details_name="n",
            billing_details_phone="p",
        )
        | dict(
            billing_details_tax_id="t",
            billing_details_city="ci",
            billing_details_country="co",
        )
        | dict(
            billing_details_line1="l1",
            billing_details_line2="l2",
            billing_details_postal_code="pc",
        )
        | dict(
            billing_details_state="st",
            outcome_network_status="ns",
            outcome_risk_level="rl",
        )
        | dict(
            outcome_seller_message="sm",
            outcome_type="ot",
            outcome_risk_score=5,
            payment_method_details_type="pt",
        )
        | dict(
            payment_method_details_card_brand="cb",
            payment_method_details_card_last4="c4",
        )
        | dict(
            payment_method_details_card_network="cn",
            payment_method_details_card_country="cc",
        )
        | dict(
            payment_method_details_card_funding="cf",
            payment_method_details_card_exp_month=6,
        )
        | dict(
            payment_method_details_card_exp_year=7,
            source_id="si",
            source_brand="sb",
            source_last4="s4",
        )
        | dict(
            source_country="sc",
            source_funding="sf",
            source_exp_month=8,
            source_exp_year=9,
        ),
    ),
    "tickers": (
        dict(ticker="t", market="m"),
        dict(locale="l", active=True),
        dict(
            cik="c",
            composite_figi="cf",
            currency_name="cn",
            name="n",
            primary_exchange="p",
            share_class_figi="s",
        )
        | dict(type="ty", last_updated_utc=JAN_2),
    ),
    "locations": (dict(id=1), dict(ip="i"), dict(country="co", city="ci")),
    "bookings": (
        dict(id=1),
        dict(price_cents=2, paid_cents=3, account="a", status="s", booked_at=JAN_2),
        dict(client_ip="i", note="n"),
    ),
}


@pytest.mark.parametrize(
    ("endpoint", "model"),
    [
        pytest.param(endpoint, model, id=model.name)
        for endpoint in ENDPOINTS
        for model in endpoint.models
    ],
)
def test_sample_record_shreds_to_expected_row(spark, endpoint, model):
    keys, required, optional = EXPECTED_ROWS[model.name]
    record_df = spark.sql(
        "SELECT :record AS record", {"record": SAMPLE_RECORDS[endpoint.name]}
    )
    rows = (
        shred_column(record_df, "record", model)
        .select(*model.columns, "etl_errors")
        .toArrow()
        .to_pylist()
    )
    assert rows == [keys | required | optional | {"etl_errors": []}]
    assert model.keys == list(keys)
    assert {field.name for field in model.fields if field.optional} == set(optional)
