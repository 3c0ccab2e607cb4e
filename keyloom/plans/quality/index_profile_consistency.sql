WITH indexed AS (
    SELECT phonenum, attriname, first(attrivalue ORDER BY date DESC, attrivalue DESC) AS index_value
    FROM index_store SEMI JOIN index_labels USING (attriname) GROUP BY 1, 2
),
profiled AS (
    SELECT row_key AS phonenum, attriname, trim(value, $PADDING) AS profile_value
    FROM current_cells c JOIN index_labels l ON l.family = c.family AND l.field = c.qualifier
)
SELECT phonenum, attriname, index_value, profile_value,
       CASE WHEN profile_value IS NULL THEN 'index_only' WHEN index_value IS NULL THEN 'profile_only'
            ELSE 'differs' END AS status
FROM indexed FULL JOIN profiled USING (phonenum, attriname)
WHERE index_value IS DISTINCT FROM profile_value
