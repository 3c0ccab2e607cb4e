SELECT source_table, day,
       count(*) FILTER (ts = 0) AS no_time,
       count(*) FILTER (ts <> 0 AND ts >= start + 86400) AS ahead,
       count(*) FILTER (ts <> 0 AND ts >= start AND ts < start + 86400) AS on_time,
       count(*) FILTER (ts <> 0 AND ts >= start - 86400 AND ts < start) AS late_day,
       count(*) FILTER (ts <> 0 AND ts >= start - 604800 AND ts < start - 86400) AS late_week,
       count(*) FILTER (ts <> 0 AND ts < start - 604800) AS late_more
FROM (SELECT *, epoch(try_strptime(day, '%Y%m%d'))::BIGINT AS start FROM feed_rows)
WHERE start IS NOT NULL AND regexp_full_match(day, '[0-9]{8}') AND day >= '0001'
GROUP BY source_table, day
