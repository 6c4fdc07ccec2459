SELECT MatchId, count(*) AS bet_rows, sum(staked) AS TurnOver_SGD, sum(gained) AS Winlost_SGD
FROM {{counting_bets}}
WHERE MatchId IS NOT NULL
GROUP BY MatchId
