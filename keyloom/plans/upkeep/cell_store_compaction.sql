SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC)::INTEGER AS version_no
FROM cell_store
QUALIFY version_no = 1 OR (version_no <= 3 AND ts >= 1519689600)
