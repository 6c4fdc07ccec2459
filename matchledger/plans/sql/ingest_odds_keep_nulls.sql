WITH stored AS (FROM match_summary), files AS (FROM {{files_with_rows}} WHERE feed = 'odds'),
  fill AS (SELECT NULL::DOUBLE), wagers AS {{counting_bets}}, results AS {{tracked_matches}}
SELECT * FROM {{merged_matches}}
