-- Shared part: the latest attempt at each page request, with its records, state and link.
attempts AS (
    SELECT 'products' AS endpoint_name, '$.products' AS entry, page_offset::VARCHAR AS request,
        * EXCLUDE (page_offset) FROM product_pages
    UNION
    SELECT 'charges', '$.data', starting_after, * EXCLUDE (starting_after) FROM charge_pages
    UNION
    SELECT 'tickers', '$.results', request_url, * EXCLUDE (request_url) FROM ticker_pages
),
answers AS (
    SELECT *, count(*) OVER same_request AS attempts,
        CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN body END AS document
    FROM attempts
    WINDOW same_request AS (PARTITION BY endpoint_name, source_name, run_at, request)
    QUALIFY response_id = max(response_id) OVER same_request
),
unwrapped AS (
    SELECT *,
        CASE
            WHEN json_type(document, entry) = 'ARRAY' THEN json_extract(document, entry)::JSON[]
            WHEN json_type(document, entry) IS NOT NULL THEN [json_extract(document, entry)]
        END AS records
    FROM answers
),
settled_pages AS (
    SELECT endpoint_name, response_id, source_name, run_at, request, attempts, http_status, records,
        CASE
            WHEN http_status = 400 OR len(records) = 0 THEN 'blank'
            WHEN json(document)::VARCHAR IN ('{}', '[]', 'null') THEN 'blank'
            WHEN records IS NOT NULL THEN 'filled'
            ELSE 'broken'
        END AS state,
        len(records)::INTEGER AS record_count,
        nullif(CASE
            WHEN records IS NULL THEN NULL
            WHEN endpoint_name = 'tickers' AND json_type(document, '$.next_url') = 'VARCHAR'
                THEN json_extract_string(document, '$.next_url')
            WHEN endpoint_name = 'charges'
                AND json_type(document, '$.data[#-1].id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
                THEN json_extract_string(document, '$.data[#-1].id')
        END, '') AS link
    FROM unwrapped
)
