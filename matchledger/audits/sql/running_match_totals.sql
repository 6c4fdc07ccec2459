SELECT MatchId, file_seq, bet_rows,
  coalesce(s.TurnOver_SGD, 0) + sum(staked) OVER files AS TurnOver_SGD,
  coalesce(s.Winlost_SGD, 0) + sum(gained) OVER files AS Winlost_SGD
FROM (
  SELECT MatchId, file_seq, count(*) AS bet_rows, sum(staked) AS staked, sum(gained) AS gained
  FROM {{counting_bets}} WHERE MatchId IS NOT NULL GROUP BY ALL
) LEFT JOIN match_summary s USING (MatchId)
WINDOW files AS (PARTITION BY MatchId ORDER BY file_seq)
