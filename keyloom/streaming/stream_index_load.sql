SELECT row_key AS phonenum, attriname, attrivalue, id, ts AS date, day FROM (SELECT DISTINCT * FROM feed_attributes)
