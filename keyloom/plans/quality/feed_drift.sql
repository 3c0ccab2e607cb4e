WITH fields AS (
    SELECT 'daily_hardware' AS source_table, day, column_name, raw
    FROM daily_hardware UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (time, day, slots))))
    UNION ALL SELECT 'daily_passwd', day, column_name, raw
    FROM daily_passwd UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (time, day))))
    UNION ALL SELECT 'daily_profile', day, column_name, raw
    FROM daily_profile UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (time, day))))
    UNION ALL SELECT 'daily_vid', day, column_name, raw
    FROM daily_vid UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (time, day))))
),
looks AS (
    SELECT source_table, column_name, day, count(*) AS n,
           CASE WHEN text IS NULL THEN 'null'
                WHEN text IN ('', 'null') THEN 'blank'
                WHEN regexp_full_match(text, '[0-9]+') THEN least(length(text), 20) || ' digits'
                WHEN contains(text, '@') THEN 'address'
                ELSE 'text' END AS look
    FROM (SELECT *, trim(raw, $PADDING) AS text FROM fields)
    GROUP BY ALL
),
gains AS (
    SELECT own.*, own.n / sum(other.n) FILTER (other.day = own.day)
           - coalesce(sum(other.n) FILTER (other.day < own.day AND other.look = own.look), 0)
             / sum(other.n) FILTER (other.day < own.day) AS gain
    FROM looks own JOIN looks other USING (source_table, column_name)
    GROUP BY own.source_table, own.column_name, own.day, own.look, own.n
)
SELECT source_table, column_name, day, sum(n)::BIGINT AS row_count, sum(greatest(gain, 0)) AS drift,
       first(look ORDER BY gain DESC, look DESC) FILTER (gain > 0) AS gaining
FROM gains
WHERE gain IS NOT NULL
GROUP BY ALL
