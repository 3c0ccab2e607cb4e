WITH incoming AS (
    SELECT row_key, 's_vid' AS family, field AS qualifier, trim(raw, $PADDING) AS value
    FROM (
        SELECT source_table, day, row_key, ts, field, raw FROM feed_fields
        UNION ALL SELECT source_table, day, row_key, ts, 'phonenum', phonenum FROM sightings
        UNION ALL SELECT source_table, day, row_key, ts, 'time', time::VARCHAR FROM sightings
    )
    WHERE source_table = 'daily_vid' AND day = '20180528' AND row_key IS NOT NULL AND raw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key, field ORDER BY ts DESC, value DESC) = 1
)
SELECT row_key, family, qualifier, coalesce(i.value, s.value) AS value,
       CASE WHEN s.value IS NULL THEN 'inserted' WHEN i.value IS NULL THEN 'kept'
            WHEN i.value = s.value THEN 'unchanged' ELSE 'updated' END AS action
FROM incoming i FULL JOIN current_cells s USING (row_key, family, qualifier)
