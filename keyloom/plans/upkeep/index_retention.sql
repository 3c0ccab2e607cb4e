SELECT * FROM (SELECT DISTINCT phonenum, attriname, attrivalue, id, date FROM index_store)
WINDOW entry AS (PARTITION BY phonenum, attriname, attrivalue)
QUALIFY max(date) OVER entry >= 1511913600 OR bool_and(date = 0) OVER entry
