-- The merge of the three feed tables. Needs `stored` and `files`.
WITH fill AS (SELECT 0), wagers AS {{counting_bets}}, results AS {{tracked_matches}}
SELECT * FROM {{merged_matches}}
