SELECT subscriber_number, term_count,
       (SELECT count(*) FROM index_store
        WHERE string_split(trim(phonenum, $PADDING), '_')[-1] = subscriber_number) AS documents_removed,
       (SELECT count(*) FROM cell_store
        WHERE string_split(trim(row_key, $PADDING), '_')[-1] = subscriber_number) AS cells_removed
FROM erase_numbers
