WITH texts AS (
    SELECT source_table, field, trim(raw, $PADDING) AS text
    FROM (
        SELECT source_table, field, raw FROM feed_fields
        UNION ALL SELECT source_table, 'phonenum', phonenum FROM feed_rows
        UNION ALL SELECT source_table, 'time', time::VARCHAR FROM feed_rows
    )
),
table_columns AS (
    SELECT 'daily_hardware' AS source_table, column_name AS field FROM (DESCRIBE daily_hardware)
    UNION ALL SELECT 'daily_passwd', column_name FROM (DESCRIBE daily_passwd)
    UNION ALL SELECT 'daily_profile', column_name FROM (DESCRIBE daily_profile)
    UNION ALL SELECT 'daily_vid', column_name FROM (DESCRIBE daily_vid)
),
outcomes AS (
    SELECT subject, version, name, is_latest, (source_table, field) IN (FROM table_columns) AS has_column,
           CASE WHEN text IS NULL THEN NULL
                WHEN text IN ('', 'null') THEN CASE WHEN keeps_blanks THEN 'converted' ELSE 'dropped' END
                WHEN first_type = 'null' THEN 'dropped'
                WHEN first_type IN ('string', 'bytes', 'boolean') THEN 'converted'
                WHEN first_type = 'int' AND regexp_full_match(text, '[+-]?[0-9]+')
                     AND try_cast(text AS INTEGER) IS NOT NULL THEN 'converted'
                WHEN first_type = 'long' AND regexp_full_match(text, '[+-]?[0-9]+')
                     AND try_cast(text AS BIGINT) IS NOT NULL THEN 'converted'
                WHEN first_type IN ('float', 'double')
                     AND regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'converted'
                ELSE 'failed' END AS outcome
    FROM schema_fields LEFT JOIN texts USING (source_table, field)
)
SELECT subject, version, name AS field, is_latest,
       CASE WHEN has_column THEN count(*) FILTER (outcome = 'converted') END AS converted,
       CASE WHEN has_column THEN count(*) FILTER (outcome = 'dropped') END AS dropped,
       CASE WHEN has_column THEN count(*) FILTER (outcome = 'failed') END AS failed
FROM outcomes GROUP BY subject, version, name, is_latest, has_column
