WITH loaded AS (
    SELECT row_key, 's_profile' AS family, field AS qualifier, day, trim(raw, $PADDING) AS new_value
    FROM feed_fields
    WHERE row_key IS NOT NULL AND field IN ('name', 'company', 'address', 'bankcard', 'platenum', 'idcard', 'telephone')
    QUALIFY row_number() OVER (PARTITION BY row_key, field, day ORDER BY ts DESC, new_value DESC) = 1
)
SELECT row_key, qualifier, day,
       coalesce(lag(new_value) OVER (PARTITION BY row_key, qualifier ORDER BY day), value) AS old_value, new_value
FROM loaded LEFT JOIN current_cells USING (row_key, family, qualifier)
QUALIFY old_value IS DISTINCT FROM new_value
