SELECT m.MatchId, count(p.MatchId) AS meetings, count(*) FILTER (earned = 3) AS home_team_wins,
  count(*) FILTER (earned = 0) AS away_team_wins, count(*) FILTER (earned = 1) AS draws,
  avg(p.TurnOver_SGD) AS mean_turnover,
  last(p.MatchId ORDER BY p.KickOffTime, p.MatchId) AS previous_match_id
FROM match_summary m LEFT JOIN {{played_sides}} p
  ON p.team_id = m.HomeId AND p.opponent_id = m.AwayId AND p.KickOffTime < m.KickOffTime
WHERE m.MatchId IS NOT NULL AND m.HomeId <> m.AwayId AND m.KickOffTime IS NOT NULL
GROUP BY m.MatchId
