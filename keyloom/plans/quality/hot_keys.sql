SELECT source_table, row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, row_key)::INTEGER AS key_rank,
       row_key, count(*) AS row_count, count(DISTINCT day) AS day_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS share
FROM sightings GROUP BY source_table, row_key
QUALIFY key_rank <= 20
