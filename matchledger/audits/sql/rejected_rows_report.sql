SELECT feed, file_seq, coalesce(fault, if(MatchId IS NULL, 'no_match_id', 'kept')) AS reason,
  count(*) AS row_count
FROM (
  SELECT 'bets' AS feed, file_seq, MatchId,
    if(SportId IN (1, 2, 5, 8, 9, 10, 15), if(Status IN ('WON', 'LOSE', 'DRAW'), NULL, 'status'),
      'sport') AS fault
  FROM bets
  UNION ALL
  SELECT 'match_result', file_seq, matchId, if(sportId IN (1, 2, 5, 8, 9, 10, 15), NULL, 'sport')
  FROM match_result
  UNION ALL
  SELECT 'odds', file_seq, matchId,
    if(betType IN (5, 11), if(row_id IN (SELECT row_id FROM {{valid_odds}}), NULL, 'placeholder'),
      'bet_type')
  FROM odds
)
GROUP BY ALL
