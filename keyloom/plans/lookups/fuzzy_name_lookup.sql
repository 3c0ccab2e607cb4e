-- DuckDB's own edit distance counts bytes, so one edit is spelled out over characters.
WITH asked AS (
    SELECT term_id, translate(attrivalue, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a
    FROM terms WHERE kind = 'fuzzy' AND attrivalue <> ''
),
known AS (
    SELECT attrivalue, translate(attrivalue, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b,
           count(DISTINCT phonenum) AS key_count
    FROM index_store WHERE attriname = 'Name' AND attrivalue <> '' GROUP BY attrivalue
)
SELECT term_id, attrivalue, (a <> b)::INTEGER AS distance, key_count
FROM asked JOIN known ON length(b) BETWEEN length(a) - 1 AND length(a) + 1
WHERE list_bool_or(list_transform(range(least(length(a), length(b)) + 1), lambda same:
    a[1:same] = b[1:same] AND (a[same + 2:] = b[same + 2:] OR a[same + 1:] = b[same + 2:] OR a[same + 2:] = b[same + 1:])))
