WITH fields AS (
    SELECT *, trim(raw, $PADDING) AS text, text NOT IN ('', 'null') AS filled
    FROM (
        SELECT 'daily_hardware' AS source_table, day, column_name, raw
        FROM daily_hardware UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (day, time, slots))))
        UNION ALL SELECT 'daily_passwd', day, column_name, raw
        FROM daily_passwd UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (day, time))))
        UNION ALL SELECT 'daily_profile', day, column_name, raw
        FROM daily_profile UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (day, time))))
        UNION ALL SELECT 'daily_vid', day, column_name, raw
        FROM daily_vid UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (day, time))))
    )
)
SELECT source_table, day, column_name,
       count(*) FILTER (raw IS NULL) AS null_count, count(*) FILTER (text = '') AS blank_count,
       count(*) FILTER (text = 'null') AS null_word_count, count(*) FILTER (filled) AS filled_count,
       count(*) FILTER (filled AND raw <> text) AS padded_count, count(DISTINCT text) FILTER (filled) AS distinct_count,
       filled_count / count(*) AS fill_rate
FROM fields GROUP BY source_table, day, column_name
