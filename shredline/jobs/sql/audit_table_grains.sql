WITH key_sizes AS (
    SELECT 'orders' AS table_name, count(*) AS size FROM orders GROUP BY o_orderkey
    UNION ALL
    SELECT 'events', count(*) FROM events GROUP BY event_id
    UNION ALL
    SELECT 'lineitem', count(*) FROM lineitem GROUP BY l_orderkey, l_linenumber
    UNION ALL
    SELECT 'conversations', count(*) FROM conversations GROUP BY conv_id, turn
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS distinct_keys,
    count(size) FILTER (size > 1) AS repeated_keys, coalesce(max(size), 0) AS largest_repeat,
    (coalesce(max(size), 0) <= 1)::INTEGER AS grain_unique
FROM (VALUES ('orders'), ('events'), ('lineitem'), ('conversations')) AS audited (table_name)
LEFT JOIN key_sizes USING (table_name)
GROUP BY table_name
