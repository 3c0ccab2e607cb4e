SELECT attriname, count(row_key) AS emitted,
       count(DISTINCT (source_table, row_key, attrivalue, ts)) FILTER (row_key IS NOT NULL) AS distinct_per_table,
       count(DISTINCT (row_key, attrivalue, ts)) FILTER (row_key IS NOT NULL) AS distinct_overall,
       count(DISTINCT (row_key, attrivalue)) FILTER (row_key IS NOT NULL) AS distinct_entries
FROM (FROM index_labels WHERE family = 's_vid') LEFT JOIN (SELECT DISTINCT * FROM history_attributes) USING (attriname)
GROUP BY attriname
