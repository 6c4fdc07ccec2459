SELECT a.MatchId, if(b.MatchId IS NULL, 'insert', 'update') AS change_type,
  list_filter([
    if(a.BetType IS DISTINCT FROM b.BetType, 'BetType', NULL),
    if(a.HomeId IS DISTINCT FROM b.HomeId, 'HomeId', NULL),
    if(a.AwayId IS DISTINCT FROM b.AwayId, 'AwayId', NULL),
    if(a.HtHomeScore IS DISTINCT FROM b.HtHomeScore, 'HtHomeScore', NULL),
    if(a.HtAwayScore IS DISTINCT FROM b.HtAwayScore, 'HtAwayScore', NULL),
    if(a.FinalHomeScore IS DISTINCT FROM b.FinalHomeScore, 'FinalHomeScore', NULL),
    if(a.FinalAwayScore IS DISTINCT FROM b.FinalAwayScore, 'FinalAwayScore', NULL),
    if(a.EventDate IS DISTINCT FROM b.EventDate, 'EventDate', NULL),
    if(a.KickOffTime IS DISTINCT FROM b.KickOffTime, 'KickOffTime', NULL),
    if(a.LeagueId IS DISTINCT FROM b.LeagueId, 'LeagueId', NULL),
    if(a.SportId IS DISTINCT FROM b.SportId, 'SportId', NULL),
    if(a.FirstOddsId IS DISTINCT FROM b.FirstOddsId, 'FirstOddsId', NULL),
    if(a.LastOddsId IS DISTINCT FROM b.LastOddsId, 'LastOddsId', NULL),
    if(a.FirstOdds1 IS DISTINCT FROM b.FirstOdds1, 'FirstOdds1', NULL),
    if(a.LastOdds1 IS DISTINCT FROM b.LastOdds1, 'LastOdds1', NULL),
    if(a.FirstOdds2 IS DISTINCT FROM b.FirstOdds2, 'FirstOdds2', NULL),
    if(a.LastOdds2 IS DISTINCT FROM b.LastOdds2, 'LastOdds2', NULL),
    if(a.FirstCom1 IS DISTINCT FROM b.FirstCom1, 'FirstCom1', NULL),
    if(a.FirstCom2 IS DISTINCT FROM b.FirstCom2, 'FirstCom2', NULL),
    if(a.FirstComx IS DISTINCT FROM b.FirstComx, 'FirstComx', NULL),
    if(a.LastCom1 IS DISTINCT FROM b.LastCom1, 'LastCom1', NULL),
    if(a.LastCom2 IS DISTINCT FROM b.LastCom2, 'LastCom2', NULL),
    if(a.LastComx IS DISTINCT FROM b.LastComx, 'LastComx', NULL),
    if(abs(a.Winlost_SGD - b.Winlost_SGD) > 0.005
      OR (a.Winlost_SGD IS NULL) <> (b.Winlost_SGD IS NULL), 'Winlost_SGD', NULL),
    if(abs(a.TurnOver_SGD - b.TurnOver_SGD) > 0.005
      OR (a.TurnOver_SGD IS NULL) <> (b.TurnOver_SGD IS NULL), 'TurnOver_SGD', NULL),
    if(a.ModifiedOn IS DISTINCT FROM b.ModifiedOn, 'ModifiedOn', NULL)
  ], lambda name: name IS NOT NULL) AS changed_columns
FROM {{consolidate}} a LEFT JOIN match_summary b ON a.MatchId = b.MatchId
WHERE change_type = 'insert' OR len(changed_columns) > 0
