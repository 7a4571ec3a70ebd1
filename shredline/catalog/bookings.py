"""An append-only bookings endpoint, and a geolocation lookup for the client IPs in published bookings."""

from shredline.catalog import geo
from shredline.plans import (
    Endpoint,
    Field,
    Landing,
    LookupPaging,
    Model,
    OffsetPaging,
    Service,
    fields,
)

BOOKING = Model(
    "bookings",
    [
        Field("id", "int", "root.id", key=True),
        *fields("int", "price_cents paid_cents"),
        *fields("str", "account status"),
        *fields("time", "booked_at"),
        *fields("str", "client_ip note", optional=True),
    ],
    audit="SELECT every(paid_cents <= price_cents) AS nothing_overpaid FROM {table}",
)

BOOKINGS = Endpoint(
    "bookings",
    [BOOKING],
    Landing("booking_pages", request_column="page_offset"),
    entrypoint="bookings",
    paging=OffsetPaging(page_size=10, block_pages=5, aligned=False),
    incremental=True,
)

# Each run looks up the client IPs known for its account as of the run's start time.
_CLIENT_IPS_SQL = """
    SELECT source_name, run_at, client_ip AS ip
    FROM {runs} LEFT JOIN (
        SELECT account, client_ip, min(etl_created_at) AS known_since FROM bookings GROUP BY account, client_ip
    ) ON account = source_name AND known_since <= run_at
"""

CLIENT_LOCATIONS = Endpoint(
    "client_locations",
    [geo.LOCATION],
    geo.LANDING,
    paging=LookupPaging(_CLIENT_IPS_SQL, geo.PATH_PAGING.url),
)

SERVICE = Service(
    "bookings", [BOOKINGS, CLIENT_LOCATIONS], base_url="https://bookings.example"
)
