SELECT phonenum, attriname, attrivalue,
       ltrim(md5('{"phonenum":"' || phonenum || '","attriname":"' || attriname
                 || '","attrivalue":"' || attrivalue || '"}'), '0') AS id,
       max(date) AS date, count(*) AS document_count
FROM index_store GROUP BY phonenum, attriname, attrivalue
