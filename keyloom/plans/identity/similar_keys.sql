WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY phonenum) AS size
    FROM (SELECT DISTINCT phonenum, attriname, attrivalue FROM index_store WHERE attrivalue NOT IN ('', 'null'))
    QUALIFY size >= 3
)
SELECT a.phonenum AS key_a, b.phonenum AS key_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b USING (attriname, attrivalue)
WHERE a.phonenum < b.phonenum
GROUP BY a.phonenum, b.phonenum, a.size, b.size HAVING similarity >= 0.3::DOUBLE
