"""A pure Python reference loader that processes runs, pages and rows sequentially.

It favours clarity over speed and shares only the declarations with the library. Tests compare the
output of the Spark jobs against it.
"""

from inspect import isfunction

from tests.sequential import loads, reads, reports, warehousing

# Maps each job name to a function that computes its expected rows from the landed tables.
EXPECTED = {
    name: function
    for module in (loads, reads, reports, warehousing)
    for name, function in vars(module).items()
    if isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
# Columns excluded from the expected rows because they have no single correct value.
NONDETERMINISTIC_COLUMNS = {
    "load_all_sources": ["message"],
    "commit_ticker_watermarks": ["etl_updated_at"],
    "extract_records": ["record_json"],
}
