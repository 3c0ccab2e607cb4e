SELECT key_a, key_b, count(*) AS shared_count, list_sort(list(DISTINCT attriname)) AS attrinames
FROM links WHERE key_a < key_b GROUP BY key_a, key_b
