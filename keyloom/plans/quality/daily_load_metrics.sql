SELECT source_table, day, sum(copies)::BIGINT AS rows_read,
       coalesce(sum(copies) FILTER (phonenum IS NULL), 0)::BIGINT AS null_keys,
       coalesce(sum(copies) FILTER (phonenum IS NOT NULL AND row_key IS NULL), 0)::BIGINT AS bad_keys,
       coalesce(sum(copies - 1) FILTER (row_key IS NOT NULL), 0)::BIGINT AS repeats,
       count(row_key) AS records, count(DISTINCT row_key) AS key_count, min(row_key) AS sample_key
FROM (SELECT * EXCLUDE (slots, collector), count(*) AS copies FROM feed_rows GROUP BY ALL)
GROUP BY source_table, day
