SELECT (3 - grouping(SportId) - grouping(LeagueId) - grouping(event_month))::INT AS depth,
  SportId, LeagueId, event_month, count(*) AS matches, sum(coalesce(TurnOver_SGD, 0)) AS turnover,
  sum(coalesce(Winlost_SGD, 0)) AS winlost, winlost / nullif(turnover, 0) AS margin
FROM (SELECT *, EventDate[:7] AS event_month FROM match_summary WHERE MatchId IS NOT NULL)
GROUP BY ROLLUP (SportId, LeagueId, event_month)
HAVING count(*) > 0
