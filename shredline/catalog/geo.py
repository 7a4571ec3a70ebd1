"""A geolocation service that is queried once for each IP address in an input table."""

from shredline.plans import (
    Endpoint,
    Field,
    Landing,
    LookupPaging,
    Model,
    Service,
    fields,
)

INPUT_TABLE = "lookup_inputs"
INPUT_SCHEMA = (
    "input_id bigint, source_name string, run_at timestamp, ip string, site string"
)

# All fields are nested under ``result``, so a response yields no row if ``result`` is not an object.
LOCATION = Model(
    "locations",
    [
        Field("id", "int", "root.result.id", key=True),
        *fields("str", "ip", under="root.result"),
        *fields("str", "country city", under="root.result", optional=True),
    ],
)

_IP_ADDRESSES_SQL = "SELECT source_name, run_at, ip FROM {lookup_inputs}"
LANDING = Landing("lookup_responses", request_column="request_url")

PATH_PAGING = LookupPaging(
    _IP_ADDRESSES_SQL, "https://geo.example/{ip}/geo/lookup", value_in="path"
)
PARAMS_PAGING = LookupPaging(
    _IP_ADDRESSES_SQL, "https://geo.example/lookup", value_in="params"
)

SERVICE = Service(
    "geo",
    [
        Endpoint("lookups_by_path", [LOCATION], LANDING, paging=PATH_PAGING),
        Endpoint("lookups_by_params", [LOCATION], LANDING, paging=PARAMS_PAGING),
    ],
    base_url="https://geo.example",
    sources=["geo-main"],
)
