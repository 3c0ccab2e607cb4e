SELECT row_key AS phonenum, time, imei, NULL::VARCHAR AS region,
       list_transform(slots, lambda each: CASE WHEN each IS NOT NULL THEN {
           carrier: CASE WHEN each.carrier IS NOT NULL
                         THEN {roaming: each.carrier.roaming, mnc: each.carrier.mnc, brand: NULL::VARCHAR} END,
           slot: each.slot,
           iccid: NULL::VARCHAR
       } END) AS slots
FROM sightings WHERE source_table = 'daily_hardware'
