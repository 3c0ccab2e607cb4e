WITH usable AS (
    SELECT cluster_id, qualifier, trim(value, $PADDING) AS text
    FROM clusters JOIN current_cells ON row_key = phonenum
    WHERE family = 's_profile' AND text NOT IN ('', 'null')
    QUALIFY row_number() OVER (PARTITION BY cluster_id, qualifier ORDER BY ts DESC, text DESC) = 1
)
SELECT cluster_id, key_count,
       max(text) FILTER (qualifier = 'name') AS name, max(text) FILTER (qualifier = 'birth') AS birth,
       max(text) FILTER (qualifier = 'company') AS company, max(text) FILTER (qualifier = 'address') AS address,
       max(text) FILTER (qualifier = 'idcard') AS idcard
FROM (SELECT cluster_id, count(*) AS key_count FROM clusters GROUP BY 1) LEFT JOIN usable USING (cluster_id)
GROUP BY cluster_id, key_count
