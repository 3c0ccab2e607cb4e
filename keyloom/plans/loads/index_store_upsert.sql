SELECT phonenum, attriname, attrivalue, id, date,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN id IN (SELECT id FROM index_store) THEN 'replaced' ELSE 'inserted' END AS action
FROM (
    SELECT row_key AS phonenum, attriname, attrivalue, id, ts AS date, true AS incoming
    FROM feed_attributes WHERE day = '20180528'
    UNION ALL SELECT phonenum, attriname, attrivalue, id, date, false FROM index_store
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY incoming DESC, date DESC, attrivalue DESC, phonenum DESC, attriname DESC) = 1
