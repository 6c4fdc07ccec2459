SELECT *,
  coalesce(Actual_Stake, 0) * coalesce(ActualRate, 0) AS staked,
  (coalesce(Actual_Stake, 0) - coalesce(Winlost, 0)) * coalesce(ActualRate, 0) AS gained
FROM bets
WHERE SportId IN (1, 2, 5, 8, 9, 10, 15) AND Status IN ('WON', 'LOSE', 'DRAW')
