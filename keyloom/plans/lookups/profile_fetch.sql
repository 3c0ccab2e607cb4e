WITH asked AS (
    SELECT term_id, as_of,
           CASE WHEN length(attrivalue) = 13 AND starts_with(attrivalue, '861')
                THEN attrivalue[10:13] || '_' || attrivalue ELSE attrivalue END AS row_key
    FROM terms WHERE kind = 'key'
)
SELECT term_id, a.row_key, family, qualifier, value, ts
FROM asked a
LEFT JOIN (FROM cell_store WHERE family IN ('s_profile', 's_vid', 's_hardware')) c
       ON c.row_key = a.row_key AND ts <= coalesce(as_of, 9223372036854775807)
QUALIFY row_number() OVER (PARTITION BY term_id, family, qualifier ORDER BY ts DESC) = 1
