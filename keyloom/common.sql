-- Views shared by the expected results of all jobs.
WITH RECURSIVE
-- Every row of the daily feeds; row_key is null where the key is rejected.
feed_rows AS (
    SELECT *, coalesce(time, 0) AS ts,
           CASE WHEN regexp_full_match(replace(trim(phonenum, $PADDING), '_', ''), '\p{Nd}+')
                 AND NOT regexp_matches(phonenum, '[\x{10000}-\x{10FFFF}]')
                THEN trim(phonenum, $PADDING) END AS row_key
    FROM (
        SELECT 'daily_hardware' AS source_table, * FROM daily_hardware
        UNION ALL BY NAME SELECT 'daily_passwd' AS source_table, * FROM daily_passwd
        UNION ALL BY NAME SELECT 'daily_profile' AS source_table, * FROM daily_profile
        UNION ALL BY NAME SELECT 'daily_vid' AS source_table, * FROM daily_vid
    )
),
sightings AS (SELECT * FROM feed_rows WHERE row_key IS NOT NULL),
dated_rows AS (
    SELECT * FROM (SELECT *, epoch(try_strptime(day, '%Y%m%d'))::BIGINT AS start FROM feed_rows)
    WHERE regexp_full_match(day, '[0-9]{8}') AND start IS NOT NULL
),

-- Every row of the history under the daily column names; row_key is null where the key is rejected.
history_rows AS (
    SELECT * EXCLUDE (number), coalesce(time, 0) AS ts,
           CASE outcome WHEN 'full_length' THEN replace(number, '-', '_')
                        WHEN 'prefixed' THEN number[10:13] || '_' || number END AS row_key
    FROM (
        SELECT *, trim(phonenum, $PADDING) AS number,
               (epoch_us(updatetime) - (epoch_us(updatetime) % 1000 + 1000) % 1000) // 1000000 AS time,
               CASE WHEN phonenum IS NULL THEN 'null_key'
                    WHEN NOT regexp_full_match(replace(number, '-', ''), '\p{Nd}+')
                      OR regexp_matches(number, '[\x{10000}-\x{10FFFF}]') THEN 'not_numeric'
                    WHEN length(number) = 18 THEN 'full_length'
                    WHEN length(number) = 13 AND starts_with(number, '861') THEN 'prefixed'
                    ELSE 'wrong_shape' END AS outcome
        FROM (
            SELECT 'raw_profile' AS source_table, * RENAME (capital AS asset, carnum AS platenum, id AS idcard)
            FROM raw_profile
            UNION ALL BY NAME
            SELECT 'raw_usernames' AS source_table, * RENAME (webstite AS website, appcount AS appaccount)
            FROM raw_usernames
            UNION ALL BY NAME
            SELECT 'raw_usernames2' AS source_table, * RENAME (appacount AS appaccount) FROM raw_usernames2
        )
    )
),
history AS (SELECT * FROM history_rows WHERE row_key IS NOT NULL),

-- One row per non-null text field, as (field, raw).
feed_fields AS (
    SELECT source_table, phonenum, row_key, time, ts, day, field, raw
    FROM feed_rows UNPIVOT (raw FOR field IN (
        COLUMNS(* EXCLUDE (source_table, phonenum, row_key, time, ts, day, slots))))
),
history_fields AS (
    SELECT source_table, phonenum, row_key, updatetime, time, ts, field, raw
    FROM history UNPIVOT (raw FOR field IN (
        COLUMNS(* EXCLUDE (source_table, phonenum, row_key, updatetime, time, ts, outcome))))
),

index_labels (family, field, attriname) AS (
    VALUES ('s_hardware', 'imei', 'imei'), ('s_hardware', 'imsi', 'imsi'),
           ('s_profile', 'idcard', 'idNum'), ('s_profile', 'bankcard', 'bankCard'),
           ('s_profile', 'platenum', 'plateNum'), ('s_profile', 'name', 'Name'),
           ('s_vid', 'wx', 'weixinNick'), ('s_vid', 'qq', 'qq'), ('s_vid', 'taobao', 'taobaoNick'),
           ('s_vid', 'weibo', 'weiboNick'), ('s_vid', 'email', 'email')
),
feed_attributes AS (
    SELECT *, trim(raw, $PADDING) AS attrivalue,
           ltrim(md5('{"phonenum":"' || row_key || '","attriname":"' || attriname
                     || '","attrivalue":"' || attriname || '"}'), '0') AS id
    FROM feed_fields JOIN index_labels USING (field)
    WHERE row_key IS NOT NULL
),
history_attributes AS (
    SELECT *, trim(raw, $PADDING) AS attrivalue,
           ltrim(md5('{"phonenum":"' || row_key || '","attriname":"' || attriname
                     || '","attrivalue":"' || attriname || '"}'), '0') AS id
    FROM history_fields JOIN index_labels USING (field)
),

-- The cells that a back-fill writes.
history_cells AS (
    SELECT row_key, CASE source_table WHEN 'raw_profile' THEN 's_profile' ELSE 's_vid' END AS family,
           field AS qualifier, raw AS value, ts
    FROM (
        SELECT source_table, row_key, field, raw, ts FROM history_fields WHERE field NOT IN ('imei', 'imsi')
        UNION ALL SELECT source_table, row_key, 'phonenum', row_key, ts FROM history
        UNION ALL SELECT source_table, row_key, 'time', time::VARCHAR, ts FROM history WHERE time IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1
),
current_cells AS (
    SELECT * FROM cell_store QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) = 1
),

-- One row per field of each schema version, with the names of its types in order.
schema_fields AS (
    SELECT subject, version, is_latest, definition ->> 'name' AS name, lower(trim(name)) AS field,
           regexp_extract_all((definition -> 'type')::VARCHAR, '[a-z]+') AS types,
           coalesce(list_filter(types, lambda each: each <> 'null')[1], 'null') AS first_type,
           list_has_any(types, ['string', 'bytes']) AS keeps_blanks,
           replace(subject, 's_', 'daily_') AS source_table
    FROM (
        SELECT subject, version, is_latest, unnest(json_extract(schema_text, '$.fields[*]')) AS definition
        FROM (SELECT *, version = max(version) OVER (PARTITION BY subject) AS is_latest FROM schema_versions)
    )
    WHERE subject IN ('s_hardware', 's_passwd', 's_profile', 's_vid')
),

-- Every field of the feeds, and with a null record_no every stored version, converted by its latest schema.
numbered_sightings AS MATERIALIZED (
    SELECT * EXCLUDE (slots) REPLACE (time::VARCHAR AS time), row_number() OVER () AS record_no FROM sightings
),
typed_texts AS (
    SELECT record_no, day, row_key, subject AS family, name AS qualifier, ts, raw, first_type, keeps_blanks,
           trim(raw, $PADDING) AS text
    FROM (
        FROM numbered_sightings UNPIVOT (raw FOR field IN (COLUMNS(* EXCLUDE (source_table, row_key, ts, record_no, day))))
    )
    JOIN schema_fields USING (source_table, field)
    WHERE is_latest
    UNION ALL
    SELECT NULL, NULL, row_key, family, qualifier, ts, value, first_type, keeps_blanks, trim(value, $PADDING)
    FROM cell_store JOIN schema_fields ON is_latest AND subject = family AND name = qualifier
),
parsed_texts AS (
    SELECT *, text IN ('', 'null') AS blank,
           regexp_full_match(text, '[+-]?[0-9]+') AS is_integer,
           regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal,
           CASE WHEN first_type IN ('string', 'bytes') THEN text
                WHEN blank THEN CASE WHEN keeps_blanks THEN text END
                WHEN first_type = 'boolean' THEN (lower(text) = 'true')::VARCHAR
                WHEN first_type = 'int' AND is_integer THEN try_cast(text AS INTEGER)::VARCHAR
                WHEN first_type = 'long' AND is_integer THEN try_cast(text AS BIGINT)::VARCHAR
                WHEN first_type = 'float' AND is_decimal THEN try_cast(text AS FLOAT)::VARCHAR
                WHEN first_type = 'double' AND is_decimal THEN try_cast(text AS DOUBLE)::VARCHAR END AS plain,
           first_type IN ('int', 'long', 'float', 'double') AND NOT blank
               AND (plain IS NULL OR plain LIKE '%inf') AS is_bad
    FROM typed_texts
),
converted_texts AS (
    SELECT *, split_part(ltrim(plain, '-'), 'e', 1) AS mantissa, replace(mantissa, '.', '') AS padded,
           trim(padded, '0') AS digits,
           coalesce(try_cast(split_part(plain, 'e', 2) AS BIGINT), 0) + length(split_part(mantissa, '.', 1)) - 1
               - (length(padded) - length(ltrim(padded, '0'))) AS exponent,
           CASE WHEN first_type IN ('float', 'double') AND NOT blank AND digits <> '' AND exponent NOT BETWEEN -3 AND 6
                THEN regexp_extract(plain, '^-?') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || exponent
                ELSE plain END AS value
    FROM parsed_texts
),
converted_sightings AS (
    SELECT row_key, family, qualifier, value, ts, day FROM converted_texts WHERE record_no IS NOT NULL
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY record_no) AND value IS NOT NULL
),

terms AS (SELECT *, trim(term, $PADDING) AS attrivalue FROM store_requests),
term_holders AS (
    SELECT term_id, phonenum, max(date) AS last_date,
           row_number() OVER (PARTITION BY term_id ORDER BY max(date) DESC, phonenum) AS hit_no
    FROM terms JOIN index_store USING (attriname, attrivalue)
    WHERE kind = 'exact'
    GROUP BY term_id, phonenum
),
erase_numbers AS (
    SELECT string_split(attrivalue, '_')[-1] AS subscriber_number, count(*) AS term_count
    FROM terms WHERE kind = 'erase' AND subscriber_number <> '' GROUP BY 1
),

-- Both directions of every link, once for each value behind it.
linking_values AS (
    SELECT * FROM (SELECT DISTINCT phonenum, attriname, attrivalue FROM index_store)
    WHERE attriname <> 'Name' AND attrivalue NOT IN ('', 'null')
    QUALIFY count(*) OVER (PARTITION BY attriname, attrivalue) <= 10
),
links AS (
    SELECT a.phonenum AS key_a, b.phonenum AS key_b, attriname
    FROM linking_values a JOIN linking_values b USING (attriname, attrivalue)
    WHERE a.phonenum <> b.phonenum
),
reached_from (phonenum, origin) AS (
    SELECT DISTINCT phonenum, phonenum FROM index_store
    UNION
    SELECT key_b, origin FROM reached_from JOIN links ON key_a = phonenum WHERE origin < key_b
),
clusters AS (SELECT phonenum, min(origin) AS cluster_id FROM reached_from GROUP BY 1)
