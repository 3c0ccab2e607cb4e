SELECT row_key, family, place // 10000 AS batch_no, (place % 10000)::INTEGER AS batch_offset, cell_count, value_bytes
FROM (
    SELECT row_key, family, count(*) AS cell_count, sum(strlen(value))::BIGINT AS value_bytes,
           row_number() OVER (ORDER BY row_key, family) - 1 AS place
    FROM current_cells GROUP BY row_key, family
)
