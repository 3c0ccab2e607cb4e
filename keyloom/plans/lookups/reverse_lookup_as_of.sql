SELECT term_id,
       first(phonenum ORDER BY date DESC, phonenum) FILTER (as_of IS NULL OR date <= as_of) AS phonenum,
       max(date) FILTER (as_of IS NULL OR date <= as_of) AS date,
       min(date) FILTER (date > as_of) AS next_date
FROM terms LEFT JOIN index_store USING (attriname, attrivalue)
WHERE kind = 'exact' GROUP BY term_id
