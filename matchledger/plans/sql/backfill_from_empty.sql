WITH stored AS (FROM match_summary WHERE false),
  files AS (SELECT feed, file_seq, 0 AS arrival FROM {{files_with_rows}})
SELECT * FROM {{merged_feeds}}
