-- The added row of nulls keeps the columns of an empty table in the result.
WITH sizes AS (
    SELECT 'raw_profile' AS source_table, column_name, strlen(raw) AS size
    FROM (FROM raw_profile UNION ALL BY NAME SELECT NULL AS phonenum)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (phonenum, updatetime))))
    UNION ALL SELECT 'raw_usernames', column_name, strlen(raw)
    FROM (FROM raw_usernames UNION ALL BY NAME SELECT NULL AS phonenum)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (phonenum, updatetime))))
    UNION ALL SELECT 'raw_usernames2', column_name, strlen(raw)
    FROM (FROM raw_usernames2 UNION ALL BY NAME SELECT NULL AS phonenum)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (phonenum, updatetime))))
)
SELECT source_table, column_name, count(size) AS value_count, coalesce(sum(size), 0)::BIGINT AS total_bytes,
       max(size) AS max_bytes, count(*) FILTER (size > 1024) AS large_count,
       count(*) FILTER (size > 20971520) AS oversize_count
FROM sizes GROUP BY source_table, column_name
