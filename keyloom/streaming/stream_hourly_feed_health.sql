SELECT source_table, time - (time % 3600 + 3600) % 3600 AS hour_start, count(*) AS row_count,
       count(*) - count(row_key) AS rejected_count, count(DISTINCT row_key) AS key_count
FROM feed_rows GROUP BY 1, 2
