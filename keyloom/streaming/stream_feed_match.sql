SELECT row_key, time - (time % 3600 + 3600) % 3600 AS hour_start,
       count(*) FILTER (source_table = 'daily_vid') AS account_rows,
       count(*) FILTER (source_table = 'daily_hardware') AS device_rows,
       first(trim(imei, $PADDING) ORDER BY time DESC, trim(imei, $PADDING) DESC) FILTER (imei IS NOT NULL) AS imei
FROM sightings WHERE time IS NOT NULL
GROUP BY 1, 2 HAVING account_rows > 0
