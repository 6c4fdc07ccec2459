SELECT *, row_number() OVER (PARTITION BY LeagueId
  ORDER BY points DESC, score_for - score_against DESC, score_for DESC, team_id) AS standing
FROM (
  SELECT LeagueId, team_id, count(*) AS played, count(*) FILTER (earned = 3) AS wins,
    count(*) FILTER (earned = 1) AS draws, count(*) FILTER (earned = 0) AS losses,
    sum(scored)::BIGINT AS score_for, sum(conceded)::BIGINT AS score_against,
    sum(earned)::BIGINT AS points
  FROM {{played_sides}}
  WHERE LeagueId IS NOT NULL
  GROUP BY ALL
)
