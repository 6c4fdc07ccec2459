SELECT team_id AS team_a, opponent_id AS team_b, count(*) AS meetings,
  count(*) FILTER (earned = 3) AS a_wins, count(*) FILTER (earned = 0) AS b_wins,
  count(*) FILTER (earned = 1) AS draws, sum(scored)::BIGINT AS a_score,
  sum(conceded)::BIGINT AS b_score, sum(coalesce(TurnOver_SGD, 0)) AS turnover,
  max(KickOffTime) AS last_kick_off
FROM {{played_sides}}
WHERE team_id < opponent_id
GROUP BY ALL
