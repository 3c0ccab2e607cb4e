SELECT row_key, family, qualifier, ts, raw AS old_value, CASE WHEN NOT is_bad THEN value END AS new_value,
       CASE WHEN is_bad THEN 'rejected' WHEN value IS NULL THEN 'dropped' ELSE 'changed' END AS action
FROM converted_texts
WHERE record_no IS NULL AND new_value IS DISTINCT FROM raw
