SELECT row_key, row_key IN (SELECT row_key FROM sightings) AS in_feeds,
       row_key IN (SELECT row_key FROM history) AS in_history,
       row_key IN (SELECT phonenum FROM index_store) AS in_index,
       row_key IN (SELECT row_key FROM cell_store) AS in_profiles
FROM (
    SELECT row_key FROM sightings UNION SELECT row_key FROM history
    UNION SELECT phonenum FROM index_store UNION SELECT row_key FROM cell_store
)
