WITH stored AS (FROM match_summary), files AS (FROM {{files_with_rows}} WHERE feed = 'bets')
SELECT * FROM {{merged_feeds}}
