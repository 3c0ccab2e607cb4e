SELECT *, count(*) OVER (PARTITION BY name, gender, birth_year)::INTEGER AS crowd_size
FROM (
    SELECT sha256('demo:' || row_key) AS pseudonym,
           max(text[1] || '*') FILTER (qualifier = 'name') AS name,
           max(text) FILTER (qualifier = 'gender') AS gender,
           (max(text[1:4]) FILTER (qualifier = 'birth' AND regexp_matches(text, '^[0-9]{4}')))::INTEGER AS birth_year
    FROM (SELECT *, nullif(nullif(trim(value, $PADDING), ''), 'null') AS text FROM current_cells)
    WHERE family = 's_profile'
    GROUP BY row_key
)
QUALIFY crowd_size < 5
