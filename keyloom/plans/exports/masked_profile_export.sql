WITH fields AS (
    SELECT row_key, qualifier, nullif(nullif(trim(value, $PADDING), ''), 'null') AS text,
           CASE WHEN length(text) > 4 THEN repeat('*', length(text) - 4) || text[-4:]
                ELSE repeat('*', length(text)) END AS starred
    FROM current_cells WHERE family = 's_profile'
)
SELECT sha256('demo:' || row_key) AS pseudonym,
       max(text[1] || '*') FILTER (qualifier = 'name') AS name,
       max(text) FILTER (qualifier = 'gender') AS gender,
       max(text[1:4]) FILTER (qualifier = 'birth' AND regexp_full_match(text[1:4], '[0-9]{4}'))::INTEGER AS birth_year,
       max(starred) FILTER (qualifier = 'bankcard') AS bankcard,
       max(starred) FILTER (qualifier = 'idcard') AS idcard,
       max(starred) FILTER (qualifier = 'telephone') AS telephone
FROM fields GROUP BY row_key
