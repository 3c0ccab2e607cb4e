WITH counted AS (
    SELECT 'index' AS product, source_table, row_key FROM (SELECT DISTINCT * FROM history_attributes)
    UNION ALL SELECT 'profile', source_table, row_key FROM (SELECT DISTINCT * EXCLUDE (imei, imsi) FROM history)
    UNION ALL SELECT 'index', unnest(['raw_profile', 'raw_usernames', 'raw_usernames2']), NULL
    UNION ALL SELECT 'profile', unnest(['raw_profile', 'raw_usernames', 'raw_usernames2']), NULL
)
SELECT product, source_table, count(row_key) AS row_count, count(DISTINCT row_key) AS key_count FROM counted GROUP BY ALL
