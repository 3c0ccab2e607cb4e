SELECT row_key, family, qualifier, value AS undone_value, restored_value
FROM current_cells LEFT JOIN (
    SELECT row_key, family, qualifier, arg_max(value, ts) AS restored_value
    FROM cell_store
    WHERE ts < epoch(DATE '2018-04-28')
    GROUP BY ALL
) USING (row_key, family, qualifier)
WHERE value IS DISTINCT FROM restored_value
