WITH stored AS (FROM match_summary), files AS (
  SELECT feed, file_seq, row_number() OVER (ORDER BY d.arrival NULLS LAST, file_seq) AS arrival
  FROM {{quarantine_files}} LEFT JOIN {{delivered_files}} d USING (feed, file_seq)
  WHERE verdict = 'ok'
)
SELECT * FROM {{merged_feeds}}
