SELECT phonenum, proposed AS row_key, count(*) AS row_count, bool_and(row_key IS NOT NULL) AS is_loaded,
       proposed IN (SELECT row_key FROM cell_store) AS is_stored
FROM (
    SELECT phonenum, row_key, regexp_extract_all(phonenum, '[0-9]+')[-1] AS number,
           number[10:13] || '_' || number AS proposed
    FROM feed_rows
)
WHERE regexp_full_match(number, '861[0-9]{10}') AND proposed <> trim(phonenum, $PADDING)
GROUP BY phonenum, proposed
