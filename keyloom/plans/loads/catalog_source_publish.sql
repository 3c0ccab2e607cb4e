WITH published AS (
    SELECT * EXCLUDE (row_key, time, ts, slots) FROM feed_rows WHERE regexp_full_match(day, '[0-9]{8}')
    UNION ALL BY NAME SELECT * EXCLUDE (row_key, time, ts, updatetime, outcome) FROM history_rows
),
measured AS (
    SELECT source_table, day, phonenum, list_value(*COLUMNS(* EXCLUDE (source_table, day))) AS texts FROM published
)
SELECT source_table, day, count(*) AS row_count, count(DISTINCT phonenum) AS spelling_count,
       sum(list_count(texts))::BIGINT AS value_count,
       coalesce(sum(list_sum(list_transform(texts, lambda text: strlen(text)))), 0)::BIGINT AS value_bytes
FROM measured
GROUP BY ALL
