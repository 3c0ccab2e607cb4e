SELECT source_table, span_days, count(*) AS sighting_count, sum(copies - 1)::BIGINT AS repeat_count
FROM (
    SELECT * EXCLUDE (start), (max(start) - min(start)) // 86400 AS span_days, count(*) AS copies
    FROM (SELECT * EXCLUDE (phonenum, day, slots, collector) FROM dated_rows WHERE row_key IS NOT NULL AND ts <> 0)
    GROUP BY ALL
)
WHERE copies > 1
GROUP BY ALL
