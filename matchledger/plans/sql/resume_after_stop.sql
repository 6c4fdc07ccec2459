WITH stored AS (FROM match_summary), runs AS (
  SELECT feed, file_seq, run, dense_rank() OVER (ORDER BY run, file_seq) AS arrival
  FROM (
    SELECT feed, file_seq, if(epoch(landed_at) < epoch(DATE '2024-09-15'), 1, 2) AS run
    FROM {{files_with_rows}} LEFT JOIN feed_files USING (file_seq)
  )
)
SELECT 1 AS snapshot_no, * FROM (WITH files AS (FROM runs WHERE run = 1) FROM {{merged_feeds}})
UNION ALL
SELECT 2, * FROM (WITH files AS (FROM runs) FROM {{merged_feeds}})
