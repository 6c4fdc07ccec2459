WITH stored AS (FROM match_summary), files AS {{files_with_rows}}
SELECT * FROM {{merged_feeds}}
