SELECT source_table, day, phonenum, time,
       CASE WHEN phonenum IS NULL THEN 'null_key'
            WHEN replace(trim(phonenum, $PADDING), '_', '') = '' THEN 'empty_key' ELSE 'not_numeric' END AS reason
FROM feed_rows WHERE row_key IS NULL
