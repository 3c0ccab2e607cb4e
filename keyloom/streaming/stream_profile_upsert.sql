WITH winners AS (
    SELECT row_key, field, trim(raw, $PADDING) AS value FROM feed_fields
    WHERE source_table = 'daily_vid' AND row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key, field ORDER BY ts DESC, value DESC) = 1
),
wide AS (
    FROM winners PIVOT (first(value) FOR field IN (
        'qq', 'wx', 'weibo', 'email', 'jd', 'alipay', 'taobao', 'website', 'webaccount', 'appname', 'appaccount'))
)
SELECT * EXCLUDE (last_time), last_time
FROM (SELECT row_key, max(ts) AS last_time FROM sightings WHERE source_table = 'daily_vid' GROUP BY 1)
LEFT JOIN wide USING (row_key)
