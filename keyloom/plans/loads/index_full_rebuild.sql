SELECT row_key AS phonenum, attriname, attrivalue, max(ts) AS date
FROM (
    SELECT row_key, attriname, attrivalue, ts FROM feed_attributes
    UNION ALL SELECT row_key, attriname, attrivalue, ts FROM history_attributes
)
GROUP BY ALL
