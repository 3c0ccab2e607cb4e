SELECT row_key, field AS qualifier, trim(raw, $PADDING) AS value, day, ts
FROM feed_fields
WHERE row_key IS NOT NULL AND field IN ('imei', 'imsi', 'model')
QUALIFY row_number() OVER (PARTITION BY row_key, field ORDER BY day DESC, ts DESC, value DESC) = 1
