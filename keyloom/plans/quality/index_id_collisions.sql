SELECT id, count(*) AS document_count, count(DISTINCT attrivalue) AS value_count,
       first(attrivalue ORDER BY date DESC, attrivalue DESC) AS kept_value,
       min(date) AS first_date, max(date) AS last_date
FROM index_store GROUP BY id HAVING value_count >= 2
