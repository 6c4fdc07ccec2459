SELECT file_seq, MatchId, sum(staked) AS TurnOver_SGD, sum(gained) AS Winlost_SGD
FROM {{counting_bets}}
GROUP BY ALL
