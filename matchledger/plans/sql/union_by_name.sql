SELECT '' AS feed, 0::BIGINT AS file_seq, * FROM match_summary WHERE false
UNION ALL BY NAME SELECT 'bets' AS feed, * FROM {{bets_rollup}}
UNION ALL BY NAME SELECT 'odds' AS feed, * FROM {{odds_open_close}}
UNION ALL BY NAME SELECT 'match_result' AS feed, * FROM {{latest_match}}
