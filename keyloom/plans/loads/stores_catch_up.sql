WITH documents AS (
    SELECT phonenum AS row_key FROM index_store UNION ALL SELECT row_key FROM (SELECT DISTINCT * FROM feed_attributes)
),
cells AS (
    SELECT row_key, family, qualifier FROM cell_store UNION SELECT row_key, family, qualifier FROM converted_sightings
)
SELECT row_key, count(*) FILTER (is_document) AS document_count, count(*) FILTER (NOT is_document) AS cell_count
FROM (SELECT row_key, true AS is_document FROM documents UNION ALL SELECT row_key, false FROM cells)
ANTI JOIN erase_numbers ON subscriber_number = string_split(trim(row_key, $PADDING), '_')[-1]
GROUP BY ALL
