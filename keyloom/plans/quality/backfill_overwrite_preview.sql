SELECT row_key, qualifier, s.value AS stored_value, s.ts AS stored_ts, h.value AS new_value, h.ts AS new_ts,
       s.ts > h.ts AS loses_newer
FROM history_cells h JOIN current_cells s USING (row_key, family, qualifier)
WHERE family = 's_vid' AND qualifier IN ('qq', 'wx', 'weibo', 'email', 'jd', 'alipay', 'taobao') AND h.value <> s.value
