SELECT term_id, count(DISTINCT d.attrivalue) AS value_count, count(d.attrivalue) AS document_count,
       coalesce(list_sort(list(DISTINCT d.attrivalue) FILTER (d.attrivalue IS NOT NULL))[1:10], []) AS first_values
FROM (FROM terms WHERE kind = 'prefix') t
LEFT JOIN index_store d ON d.attriname = t.attriname AND t.attrivalue <> '' AND starts_with(d.attrivalue, t.attrivalue)
GROUP BY term_id
