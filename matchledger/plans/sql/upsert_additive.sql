WITH d AS (SELECT MatchId, sum(staked) AS staked, sum(gained) AS gained FROM {{counting_bets}} GROUP BY ALL)
SELECT s.* REPLACE (
  coalesce(d.MatchId, s.MatchId) AS MatchId,
  coalesce(s.Winlost_SGD, 0) + coalesce(gained, 0) AS Winlost_SGD,
  coalesce(s.TurnOver_SGD, 0) + coalesce(staked, 0) AS TurnOver_SGD)
FROM match_summary s FULL JOIN d ON s.MatchId = d.MatchId
