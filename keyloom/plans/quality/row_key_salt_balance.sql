SELECT row_key[1:2] AS bucket, count(*) AS key_count, sum(cells)::BIGINT AS cell_count, sum(bytes)::BIGINT AS value_bytes,
       sum(cells) / avg(sum(cells)) OVER () AS load_ratio,
       first(row_key ORDER BY cells DESC, row_key) AS heaviest_key, max(cells) AS heaviest_cells
FROM (SELECT row_key, count(*) AS cells, sum(strlen(value)) AS bytes FROM cell_store GROUP BY row_key)
GROUP BY bucket
