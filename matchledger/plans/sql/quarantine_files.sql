SELECT file_seq, feed,
  CASE WHEN file_columns IS NULL THEN 'unreadable' WHEN len(absent) > 0 THEN 'missing_columns'
    ELSE 'ok' END AS verdict,
  if(file_columns IS NULL, [], list_sort(absent)) AS missing_names
FROM {{listed_feed_files}}
