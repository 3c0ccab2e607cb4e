WITH mapped AS (
    SELECT *, string_split(row_key, '_')[-1] AS number, number[10:13] || '_' || number AS canonical
    FROM cell_store WHERE regexp_full_match(number, '861[0-9]{10}')
)
SELECT canonical AS row_key, family, qualifier,
       CASE qualifier WHEN 'phonenum' THEN canonical ELSE m.value END AS value, ts, m.row_key AS source_key
FROM mapped m
WHERE canonical IN (SELECT canonical FROM mapped WHERE row_key <> canonical)
QUALIFY row_number() OVER (PARTITION BY canonical, family, qualifier ORDER BY ts DESC, m.value DESC, m.row_key DESC) = 1
