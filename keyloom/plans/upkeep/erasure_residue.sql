SELECT subscriber_number, source_table, count(*) AS row_count, max(ts) AS last_time
FROM (SELECT source_table, row_key, ts FROM sightings UNION ALL SELECT source_table, row_key, ts FROM history)
JOIN erase_numbers ON subscriber_number = string_split(row_key, '_')[-1]
GROUP BY ALL
