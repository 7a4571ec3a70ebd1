WITH landed AS (
    SELECT source_name, 'products' AS endpoint_name, run_at FROM product_pages
    UNION
    SELECT source_name, 'charges', run_at FROM charge_pages
    UNION
    SELECT source_name, 'tickers', run_at FROM ticker_pages
)
SELECT source_name, endpoint_name, nullif(watermark_committed, '') AS resume_from,
    coalesce(watermark_staged, '') NOT IN ('', coalesce(watermark_committed, '')) AS "uncommitted",
    count(run_at) AS runs, max(run_at) AS last_run_at
FROM api_watermark
FULL JOIN landed USING (source_name, endpoint_name)
GROUP BY ALL
