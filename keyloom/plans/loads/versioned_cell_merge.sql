SELECT *, ts = max(ts) OVER (PARTITION BY row_key, qualifier) AS is_current
FROM (
    SELECT row_key, field AS qualifier, CASE ts WHEN 0 THEN 1527724800 ELSE ts END AS ts,
           trim(raw, $PADDING) AS value, 'feed' AS origin
    FROM feed_fields WHERE row_key IS NOT NULL AND field IN ('imei', 'imsi', 'model')
    UNION ALL SELECT row_key, qualifier, ts, value, 'store' FROM cell_store WHERE family = 's_hardware'
)
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, ts ORDER BY origin, value DESC) = 1
