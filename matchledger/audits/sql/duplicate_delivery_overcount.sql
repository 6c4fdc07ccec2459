SELECT MatchId, count(*) AS repeated_files, sum((deliveries - 1) * TurnOver_SGD) AS excess_turnover,
  sum((deliveries - 1) * Winlost_SGD) AS excess_winlost
FROM {{bets_rollup}} JOIN {{delivered_files}} USING (file_seq)
WHERE feed = 'bets' AND deliveries > 1 AND MatchId IS NOT NULL
GROUP BY MatchId
