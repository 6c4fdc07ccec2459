WITH stored AS (FROM match_summary), files AS {{delivered_files}}
SELECT * FROM {{merged_feeds}}
