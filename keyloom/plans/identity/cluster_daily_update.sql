WITH RECURSIVE held AS (
    SELECT phonenum, attriname, attrivalue FROM index_store
    UNION SELECT row_key, attriname, attrivalue FROM feed_attributes WHERE family = 's_hardware' AND day = '20180528'
),
linking AS (
    SELECT * FROM held WHERE attriname <> 'Name' AND attrivalue NOT IN ('', 'null')
    QUALIFY count(*) OVER (PARTITION BY attriname, attrivalue) <= 10
),
new_links AS (
    SELECT DISTINCT a.phonenum AS key_a, b.phonenum AS key_b FROM linking a JOIN linking b USING (attriname, attrivalue)
),
reached (phonenum, origin) AS (
    SELECT DISTINCT phonenum, phonenum FROM held
    UNION SELECT key_b, origin FROM reached JOIN new_links ON key_a = phonenum WHERE origin < key_b
)
SELECT phonenum, cluster_id AS old_cluster_id, new_cluster_id
FROM (SELECT phonenum, min(origin) AS new_cluster_id FROM reached GROUP BY 1) LEFT JOIN clusters USING (phonenum)
WHERE cluster_id IS DISTINCT FROM new_cluster_id
