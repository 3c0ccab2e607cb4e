SELECT * FROM history_cells ANTI JOIN cell_store USING (row_key, family, qualifier)
WHERE family = 's_profile' AND qualifier NOT IN ('phonenum', 'time')
