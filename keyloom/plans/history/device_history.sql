WITH timeline AS (
    SELECT row_key, time, max(trim(imei, $PADDING)) AS handset FROM sightings
    WHERE time IS NOT NULL AND trim(imei, $PADDING) <> '' GROUP BY row_key, time
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY time)
              - row_number() OVER (PARTITION BY row_key, handset ORDER BY time) AS period
    FROM timeline
)
SELECT row_key, min(time) AS valid_from, lead(min(time)) OVER (PARTITION BY row_key ORDER BY min(time)) AS valid_to,
       handset AS imei, count(*) AS sighting_count
FROM numbered GROUP BY row_key, handset, period
