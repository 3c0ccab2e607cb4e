SELECT attriname, attrivalue, chunk_no, list(phonenum ORDER BY phonenum) AS phonenums, key_count
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY attriname, attrivalue ORDER BY phonenum) - 1) // 256)::INTEGER AS chunk_no,
           count(*) OVER (PARTITION BY attriname, attrivalue) AS key_count
    FROM (SELECT DISTINCT attriname, attrivalue, phonenum FROM index_store)
)
GROUP BY attriname, attrivalue, chunk_no, key_count
