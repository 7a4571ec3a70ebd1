WITH both_sides AS (
    SELECT source_name, run_at, input_id,
        unnest([
            'https://geo.example/' || ip || '/geo/lookup',
            'https://geo.example/lookup?ip=' || replace(url_encode(ip), '%20', '+')
        ]) AS request_url
    FROM lookup_inputs
    WHERE ip IS NOT NULL
    UNION ALL BY NAME
    SELECT source_name, run_at, request_url, response_id FROM lookup_responses
)
SELECT source_name, run_at, request_url,
    CASE WHEN count(input_id) > 0 THEN 'unanswered' ELSE 'unrequested' END AS problem,
    count(input_id) AS input_rows, count(DISTINCT response_id) AS attempts
FROM both_sides
GROUP BY source_name, run_at, request_url
HAVING input_rows = 0 OR attempts = 0
