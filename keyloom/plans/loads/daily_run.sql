WITH records AS MATERIALIZED (
    SELECT * EXCLUDE (slots, ts) REPLACE (time::VARCHAR AS time), row_number() OVER () AS record_no
    FROM sightings WHERE day = '20180528'
),
named_values AS (
    SELECT source_table, row_key, list((field, raw) ORDER BY field) AS content
    FROM (FROM records UNPIVOT (raw FOR field IN (COLUMNS(* EXCLUDE (source_table, row_key, record_no)))))
    JOIN schema_fields USING (source_table, field)
    WHERE is_latest
    GROUP BY source_table, row_key, record_no
),
counted AS (
    SELECT 'index' AS product, source_table, row_key FROM (SELECT DISTINCT * FROM feed_attributes WHERE day = '20180528')
    UNION ALL SELECT 'profile', source_table, row_key FROM (SELECT DISTINCT * FROM named_values)
    UNION ALL SELECT 'index', unnest(['daily_hardware', 'daily_profile', 'daily_vid']), NULL
    UNION ALL SELECT 'profile', unnest(['daily_hardware', 'daily_passwd', 'daily_profile', 'daily_vid']), NULL
)
SELECT product, source_table, count(row_key) AS row_count, count(DISTINCT row_key) AS key_count FROM counted GROUP BY ALL
