WITH conditions AS (
    SELECT *, count(*) OVER (PARTITION BY request_id)::INTEGER AS condition_count
    FROM (SELECT DISTINCT request_id, attriname, attrivalue FROM terms WHERE kind = 'exact')
)
SELECT request_id, phonenum, condition_count, max(date) AS last_date
FROM conditions JOIN index_store USING (attriname, attrivalue)
WHERE condition_count >= 2
GROUP BY 1, 2, 3 HAVING count(DISTINCT (attriname, attrivalue)) = condition_count
