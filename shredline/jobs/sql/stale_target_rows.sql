WITH
-- with settled_pages
, records AS (SELECT unnest(records) AS record FROM settled_pages WHERE endpoint_name = 'tickers'),
sent AS (
    SELECT record ->> '$.ticker' AS ticker, record ->> '$.market' AS market
    FROM records
    WHERE json_type(record, '$.ticker') = 'VARCHAR' AND json_type(record, '$.market') = 'VARCHAR'
)
SELECT ticker, market, name, active, coalesce(etl_updated_at, etl_created_at) AS last_loaded_at
FROM published_tickers
ANTI JOIN sent USING (ticker, market)
