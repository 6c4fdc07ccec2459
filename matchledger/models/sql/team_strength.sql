-- The solution as a series: each term is half the opponents' mean of the term before.
WITH RECURSIVE sides AS {{played_sides}}, teams AS (
  SELECT team_id, count(*) AS played, avg((sign(scored - conceded) + 1) / 2) AS mean_result
  FROM sides GROUP BY team_id
), series(step, team_id, term) AS (
  SELECT 0, team_id, mean_result FROM teams
  UNION ALL
  SELECT step + 1, sides.team_id, avg(term) / 2
  FROM series JOIN sides ON sides.opponent_id = series.team_id
  WHERE step < 50
  GROUP BY step, sides.team_id
)
SELECT team_id, played, mean_result, sum(term) AS strength
FROM teams JOIN series USING (team_id)
GROUP BY ALL
