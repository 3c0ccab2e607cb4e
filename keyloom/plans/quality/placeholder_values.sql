SELECT attriname, attrivalue, count(DISTINCT phonenum) AS key_count, count(*) AS document_count,
       count(DISTINCT phonenum) / label_keys AS key_share
FROM index_store JOIN (SELECT attriname, count(DISTINCT phonenum) AS label_keys FROM index_store GROUP BY 1) USING (attriname)
GROUP BY attriname, attrivalue, label_keys HAVING key_count > 10
