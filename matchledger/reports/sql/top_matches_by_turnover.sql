SELECT LeagueId,
  row_number() OVER (PARTITION BY LeagueId ORDER BY TurnOver_SGD DESC, MatchId)::INT AS place,
  MatchId, HomeId, AwayId, TurnOver_SGD, Winlost_SGD,
  TurnOver_SGD / sum(TurnOver_SGD) OVER (PARTITION BY LeagueId) AS league_share
FROM {{consolidate}}
WHERE LeagueId IS NOT NULL AND TurnOver_SGD > 0
QUALIFY place <= 10
