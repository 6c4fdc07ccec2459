WITH markets AS (
  SELECT MatchId, 'three_way' AS market, FirstCom1 AS first_home, LastCom1 AS last_home,
    CASE WHEN FirstCom1 > 1 AND FirstComx > 1 AND FirstCom2 > 1
      THEN 1 / FirstCom1 + 1 / FirstComx + 1 / FirstCom2 END AS first_overround,
    CASE WHEN LastCom1 > 1 AND LastComx > 1 AND LastCom2 > 1
      THEN 1 / LastCom1 + 1 / LastComx + 1 / LastCom2 END AS last_overround
  FROM match_summary
  UNION ALL
  SELECT MatchId, 'two_way', FirstOdds1, LastOdds1,
    CASE WHEN FirstOdds1 > 1 AND FirstOdds2 > 1 THEN 1 / FirstOdds1 + 1 / FirstOdds2 END,
    CASE WHEN LastOdds1 > 1 AND LastOdds2 > 1 THEN 1 / LastOdds1 + 1 / LastOdds2 END
  FROM match_summary
)
SELECT MatchId, market, first_overround, 1 / first_home / first_overround AS first_home_chance,
  last_overround, 1 / last_home / last_overround AS last_home_chance,
  last_home_chance / first_home_chance AS home_chance_ratio
FROM markets
WHERE MatchId IS NOT NULL AND first_overround IS NOT NULL
