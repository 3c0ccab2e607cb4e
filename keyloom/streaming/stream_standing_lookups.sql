SELECT term_id, count(*) AS hit_count, min(ts) AS first_time, max(ts) AS last_time
FROM terms JOIN feed_attributes USING (attriname, attrivalue)
WHERE kind = 'exact' GROUP BY term_id
