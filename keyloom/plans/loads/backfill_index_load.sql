SELECT row_key AS phonenum, attriname, attrivalue, id, ts AS date
FROM (SELECT DISTINCT * FROM history_attributes)
