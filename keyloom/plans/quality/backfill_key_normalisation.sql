SELECT phonenum, outcome, row_key, count(*) AS row_count FROM history_rows GROUP BY ALL
