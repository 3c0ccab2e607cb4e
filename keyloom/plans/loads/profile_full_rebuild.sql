SELECT row_key, field AS qualifier, value, origin
FROM (
    SELECT row_key, field, trim(raw, $PADDING) AS value, 'daily' AS origin, day, time
    FROM feed_fields WHERE row_key IS NOT NULL AND source_table IN ('daily_profile', 'daily_vid')
    UNION ALL
    SELECT row_key, field, raw, 'raw', NULL, epoch_us(updatetime) FROM history_fields WHERE field NOT IN ('imei', 'imsi')
)
QUALIFY row_number() OVER (PARTITION BY row_key, field ORDER BY origin, day DESC, time DESC NULLS LAST, value DESC) = 1
