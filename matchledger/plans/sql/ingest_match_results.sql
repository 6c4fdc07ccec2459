WITH stored AS (FROM match_summary), files AS (FROM {{files_with_rows}} WHERE feed = 'match_result')
SELECT * FROM {{merged_feeds}}
