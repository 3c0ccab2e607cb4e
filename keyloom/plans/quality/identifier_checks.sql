SELECT attriname, attrivalue,
       CASE WHEN NOT regexp_full_match(attrivalue, CASE attriname WHEN 'bankCard' THEN '[0-9]{16,19}'
                                                   WHEN 'idNum' THEN '[0-9]{17}[0-9X]' ELSE '[0-9]{15}' END)
                THEN 'bad_form'
            WHEN attriname = 'idNum' AND attrivalue[18] <> '10X98765432'[1 + list_sum(list_transform(range(1, 18),
                lambda place: (ascii(attrivalue[place]) - 48) * (1 << (18 - place))))::BIGINT % 11]
                THEN 'bad_check'
            WHEN attriname IN ('imei', 'bankCard') AND list_sum(list_transform(range(1, length(attrivalue) + 1),
                lambda place: CASE place % 2 WHEN 1 THEN ascii(attrivalue[-place]) - 48
                              ELSE [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(attrivalue[-place]) - 47] END)) % 10 <> 0
                THEN 'bad_check'
            ELSE 'ok' END AS verdict,
       count(DISTINCT phonenum) AS key_count
FROM index_store WHERE attriname IN ('imei', 'imsi', 'bankCard', 'idNum') GROUP BY attriname, attrivalue
