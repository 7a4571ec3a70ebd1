"""A stock ticker service with next-URL pagination and incremental loading."""

from shredline.plans import (
    BearerAuth,
    Endpoint,
    Field,
    Landing,
    Model,
    NextUrlPaging,
    Service,
    fields,
)

TICKER = Model(
    "tickers",
    [
        Field("ticker", "str", "root.ticker", key=True),
        Field("market", "str", "root.market", key=True),
        *fields("str", "locale"),
        *fields("bool", "active"),
        *fields(
            "str",
            "cik composite_figi currency_name name primary_exchange share_class_figi type",
            optional=True,
        ),
        *fields("time", "last_updated_utc", optional=True),
    ],
)

SERVICE = Service(
    "quotes",
    [
        Endpoint(
            "tickers",
            [TICKER],
            Landing("ticker_pages", request_column="request_url"),
            entrypoint="results",
            paging=NextUrlPaging(first="https://quotes.example/tickers", resume="skip"),
            incremental=True,
        )
    ],
    base_url="https://quotes.example",
    auth=BearerAuth("QUOTES_TOKEN"),
)
