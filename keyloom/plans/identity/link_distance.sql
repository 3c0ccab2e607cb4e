WITH RECURSIVE reached (phonenum, hops, nearest_seed) USING KEY (phonenum) AS (
    SELECT DISTINCT phonenum, 0, phonenum FROM index_store
    WHERE string_split(trim(phonenum, $PADDING), '_')[-1] IN (SELECT subscriber_number FROM erase_numbers)
    UNION ALL
    SELECT key_b, min(hops) + 1, min(nearest_seed)
    FROM reached JOIN links ON key_a = phonenum
    WHERE key_b NOT IN (SELECT phonenum FROM recurring.reached)
    GROUP BY key_b
)
SELECT * FROM reached
