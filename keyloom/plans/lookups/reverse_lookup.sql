SELECT term_id, count(phonenum) AS key_count,
       coalesce(list(phonenum ORDER BY hit_no) FILTER (hit_no <= 10), []) AS phonenums, max(last_date) AS last_date
FROM terms LEFT JOIN term_holders USING (term_id)
WHERE kind = 'exact' GROUP BY term_id
