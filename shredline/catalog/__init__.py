"""Built-in service declarations, with at least one for each kind of pagination and nesting."""

from shredline.catalog import billing, cast, geo, payments, quotes, shop, weather
from shredline.plans import Registry

# Services included in every scheduled load; the others are loaded by name.
SCHEDULED = Registry(
    [cast.SERVICE, weather.SERVICE, shop.SERVICE, payments.SERVICE, quotes.SERVICE]
)
REGISTRY = Registry([*SCHEDULED.services, billing.SERVICE, geo.SERVICE])
CHARACTERS = cast.SERVICE.endpoint("characters")
WEATHER = weather.SERVICE.endpoint("weather")
PRODUCTS = shop.SERVICE.endpoint("products")
CHARGES = payments.SERVICE.endpoint("charges")
TICKERS = quotes.SERVICE.endpoint("tickers")
INVOICES = billing.SERVICE.endpoint("invoices")
TRANSACTIONS = billing.SERVICE.endpoint("transactions")
LOOKUPS_BY_PATH = geo.SERVICE.endpoint("lookups_by_path")
LOOKUPS_BY_PARAMS = geo.SERVICE.endpoint("lookups_by_params")

# All list endpoints, as opposed to lookup endpoints.
LISTINGS = (CHARACTERS, WEATHER, INVOICES, TRANSACTIONS, PRODUCTS, CHARGES, TICKERS)
