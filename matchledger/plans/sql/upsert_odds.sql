WITH fill AS (SELECT 0), ticks AS (SELECT * REPLACE (0 AS file_seq) FROM {{valid_odds}})
SELECT MatchId,
  any_value(BetType ORDER BY ModifiedOn DESC NULLS FIRST, side) AS BetType,
  any_value(HomeId ORDER BY ModifiedOn DESC NULLS FIRST, side) AS HomeId,
  any_value(AwayId ORDER BY ModifiedOn DESC NULLS FIRST, side) AS AwayId,
  any_value(HtHomeScore ORDER BY ModifiedOn DESC NULLS FIRST, side) AS HtHomeScore,
  any_value(HtAwayScore ORDER BY ModifiedOn DESC NULLS FIRST, side) AS HtAwayScore,
  any_value(FinalHomeScore ORDER BY ModifiedOn DESC NULLS FIRST, side) AS FinalHomeScore,
  any_value(FinalAwayScore ORDER BY ModifiedOn DESC NULLS FIRST, side) AS FinalAwayScore,
  any_value(EventDate ORDER BY ModifiedOn DESC NULLS FIRST, side) AS EventDate,
  any_value(KickOffTime ORDER BY ModifiedOn DESC NULLS FIRST, side) AS KickOffTime,
  any_value(LeagueId ORDER BY ModifiedOn DESC NULLS FIRST, side) AS LeagueId,
  any_value(SportId ORDER BY ModifiedOn DESC NULLS FIRST, side) AS SportId,
  any_value(FirstOddsId ORDER BY ModifiedOn ASC NULLS FIRST, side) AS FirstOddsId,
  any_value(LastOddsId ORDER BY ModifiedOn DESC NULLS FIRST, side) AS LastOddsId,
  any_value(FirstOdds1 ORDER BY ModifiedOn ASC NULLS FIRST, side) AS FirstOdds1,
  any_value(LastOdds1 ORDER BY ModifiedOn DESC NULLS FIRST, side) AS LastOdds1,
  any_value(FirstOdds2 ORDER BY ModifiedOn ASC NULLS FIRST, side) AS FirstOdds2,
  any_value(LastOdds2 ORDER BY ModifiedOn DESC NULLS FIRST, side) AS LastOdds2,
  any_value(FirstCom1 ORDER BY ModifiedOn ASC NULLS FIRST, side) AS FirstCom1,
  any_value(FirstCom2 ORDER BY ModifiedOn ASC NULLS FIRST, side) AS FirstCom2,
  any_value(FirstComx ORDER BY ModifiedOn ASC NULLS FIRST, side) AS FirstComx,
  any_value(LastCom1 ORDER BY ModifiedOn DESC NULLS FIRST, side) AS LastCom1,
  any_value(LastCom2 ORDER BY ModifiedOn DESC NULLS FIRST, side) AS LastCom2,
  any_value(LastComx ORDER BY ModifiedOn DESC NULLS FIRST, side) AS LastComx,
  any_value(Winlost_SGD ORDER BY ModifiedOn DESC NULLS FIRST, side) AS Winlost_SGD,
  any_value(TurnOver_SGD ORDER BY ModifiedOn DESC NULLS FIRST, side) AS TurnOver_SGD,
  max(ModifiedOn) AS ModifiedOn
FROM (
  SELECT 0 AS side, * FROM match_summary
  UNION ALL BY NAME SELECT 1 AS side, * FROM {{open_close_of_ticks}}
)
GROUP BY MatchId
