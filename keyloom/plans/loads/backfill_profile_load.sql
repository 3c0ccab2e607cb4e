SELECT * FROM history_cells WHERE family = 's_profile'
