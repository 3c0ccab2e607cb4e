SELECT term_id, hit_no::INTEGER AS hit_no, phonenum,
       max(value) FILTER (family = 's_profile' AND qualifier = 'name') AS name,
       max(value) FILTER (family = 's_profile' AND qualifier = 'company') AS company,
       max(value) FILTER (family = 's_vid' AND qualifier = 'email') AS email,
       max(value) FILTER (family = 's_hardware' AND qualifier = 'model') AS model
FROM term_holders LEFT JOIN current_cells ON row_key = phonenum
WHERE hit_no <= 10 GROUP BY 1, 2, 3
