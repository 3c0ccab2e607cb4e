SELECT phonenum, qq, wx, weibo, email, jd, alipay, taobao, website, webaccount, appname, appaccount, updatetime,
       count(*) FILTER (source_table = 'raw_usernames') AS copies_first,
       count(*) FILTER (source_table = 'raw_usernames2') AS copies_second
FROM history_rows WHERE source_table <> 'raw_profile' AND phonenum IS NOT NULL GROUP BY ALL
