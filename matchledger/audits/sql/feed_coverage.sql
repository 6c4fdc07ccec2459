SELECT c.*, s.MatchId IS NOT NULL AS is_stored,
  bet_rows > 0 AND result_rows = 0 AND s.SportId IS NULL AS is_orphan
FROM (
  SELECT MatchId, count(*) FILTER (feed = 'bets') AS bet_rows,
    count(*) FILTER (feed = 'match_result') AS result_rows,
    count(*) FILTER (feed = 'odds') AS odds_rows
  FROM (
    SELECT MatchId, 'bets' AS feed FROM {{counting_bets}}
    UNION ALL SELECT matchId, 'match_result' FROM {{tracked_matches}}
    UNION ALL SELECT matchId, 'odds' FROM {{valid_odds}}
  )
  WHERE MatchId IS NOT NULL
  GROUP BY MatchId
) c LEFT JOIN match_summary s ON s.MatchId = c.MatchId
