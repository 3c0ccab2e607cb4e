-- The date is that of the earliest sighting in the first batch that has the value; here all is one batch.
SELECT * FROM (
    SELECT row_key AS phonenum, attriname, attrivalue, min(ts) AS date FROM feed_attributes
    WHERE family = 's_vid' GROUP BY 1, 2, 3
) ANTI JOIN index_store USING (phonenum, attriname, attrivalue)
