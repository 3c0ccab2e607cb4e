SELECT row_key, family, qualifier, ts, value, ts = max(ts) OVER (PARTITION BY row_key, family, qualifier) AS is_current
FROM (
    SELECT row_key, family, qualifier, CASE ts WHEN 0 THEN 1527724800 ELSE ts END AS ts, value, true AS fed
    FROM converted_sightings
    UNION ALL SELECT row_key, family, qualifier, ts, value, false FROM cell_store
)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts ORDER BY fed DESC, value DESC) = 1
