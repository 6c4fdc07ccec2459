WITH stored AS (FROM match_summary WHERE false), files AS (
  SELECT feed, file_seq, file_seq AS arrival FROM {{quarantine_files}} WHERE verdict = 'ok'
)
SELECT * FROM {{merged_feeds}}
