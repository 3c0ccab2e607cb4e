SELECT phonenum, attriname, attrivalue,
       ltrim(md5('{"phonenum":"' || phonenum || '","attriname":"' || attriname
                 || '","attrivalue":"' || attriname || '"}'), '0') AS id,
       date
FROM (
    SELECT row_key AS phonenum, attriname, trim(value, $PADDING) AS attrivalue, ts AS date
    FROM current_cells JOIN index_labels USING (family)
    WHERE qualifier = field
)
ANTI JOIN index_store USING (phonenum, attriname, attrivalue)
WHERE attrivalue NOT IN ('', 'null')
