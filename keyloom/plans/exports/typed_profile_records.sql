WITH texts AS (
    SELECT row_key, trim(name, $PADDING) AS name, time, day,
           nullif(nullif(trim(age, $PADDING), ''), 'null') AS age_text,
           nullif(nullif(trim(salary, $PADDING), ''), 'null') AS salary_text,
           nullif(nullif(trim(asset, $PADDING), ''), 'null') AS asset_text
    FROM (
        SELECT DISTINCT phonenum, row_key, name, age, salary, asset, time, day
        FROM sightings WHERE source_table = 'daily_profile'
    )
)
SELECT row_key AS phonenum, name,
       CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN try_cast(age_text AS INTEGER) END AS age,
       CASE WHEN regexp_full_match(salary_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(salary_text AS DOUBLE)) THEN try_cast(salary_text AS DOUBLE) END AS salary,
       CASE WHEN regexp_full_match(asset_text, '[+-]?[0-9]+') THEN try_cast(asset_text AS BIGINT) END AS asset,
       time, day,
       list_filter([
           CASE WHEN age_text IS NOT NULL AND age IS NULL THEN 'age' END,
           CASE WHEN asset_text IS NOT NULL AND asset IS NULL THEN 'asset' END,
           CASE WHEN salary_text IS NOT NULL AND salary IS NULL THEN 'salary' END
       ], lambda each: each IS NOT NULL) AS bad_fields
FROM texts
