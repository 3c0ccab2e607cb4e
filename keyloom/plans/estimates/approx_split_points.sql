WITH ordered AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS place, count(*) OVER () AS total FROM cell_store)
SELECT split_no::INTEGER AS split_no, min(row_key) AS split_key, total AS cell_total
FROM range(1, 32) splits (split_no) JOIN ordered ON place * 32 >= split_no * total
GROUP BY split_no, total
