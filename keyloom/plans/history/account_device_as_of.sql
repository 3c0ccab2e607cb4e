SELECT a.row_key, a.time, a.appname, d.imei, d.time AS device_time
FROM (SELECT DISTINCT row_key, time, trim(appname, $PADDING) AS appname FROM sightings
      WHERE time IS NOT NULL AND appname IS NOT NULL) a
LEFT JOIN (SELECT row_key, time, trim(imei, $PADDING) AS imei FROM sightings WHERE imei IS NOT NULL) d
       ON d.row_key = a.row_key AND d.time BETWEEN a.time - 86400 AND a.time
QUALIFY row_number() OVER (PARTITION BY a.row_key, a.time, a.appname ORDER BY d.time DESC, d.imei DESC) = 1
