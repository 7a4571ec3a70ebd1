WITH RECURSIVE
-- with settled_pages
, charges AS (SELECT * FROM settled_pages WHERE endpoint_name = 'charges'),
walk AS (
    SELECT DISTINCT source_name, run_at, NULL::VARCHAR AS request, []::VARCHAR[] AS cursors FROM charges
    UNION ALL
    SELECT w.source_name, w.run_at, p.link, list_append(w.cursors, p.link)
    FROM walk AS w
    JOIN charges AS p
        ON p.source_name = w.source_name AND p.run_at = w.run_at AND p.request IS NOT DISTINCT FROM w.request
    WHERE p.state = 'filled' AND p.link IS NOT NULL AND NOT list_contains(w.cursors, p.link)
)
SELECT w.source_name, w.run_at, len(w.cursors)::INTEGER AS page_number, w.request AS starting_after,
    CASE WHEN p.state = 'filled' THEN p.record_count ELSE 0 END AS record_count,
    arg_max(
        CASE
            WHEN p.state IS DISTINCT FROM 'filled' THEN coalesce(p.state, 'blank')
            WHEN p.link IS NULL THEN 'no_link'
            ELSE 'loop'
        END,
        len(w.cursors)
    ) OVER (PARTITION BY w.source_name, w.run_at) AS ending
FROM walk AS w
LEFT JOIN charges AS p
    ON p.source_name = w.source_name AND p.run_at = w.run_at AND p.request IS NOT DISTINCT FROM w.request
