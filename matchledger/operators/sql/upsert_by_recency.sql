SELECT MatchId,
  any_value(BetType ORDER BY ModifiedOn DESC NULLS FIRST, row_id NULLS FIRST) AS BetType,
  any_value(LeagueId ORDER BY ModifiedOn DESC NULLS FIRST, row_id NULLS FIRST) AS LeagueId,
  any_value(KickOffTime ORDER BY ModifiedOn ASC NULLS FIRST, row_id NULLS FIRST) AS KickOffTime,
  any_value(FinalHomeScore ORDER BY ModifiedOn DESC NULLS FIRST, row_id NULLS FIRST) AS FinalHomeScore,
  any_value(FinalAwayScore ORDER BY ModifiedOn DESC NULLS FIRST, row_id NULLS FIRST) AS FinalAwayScore,
  max(ModifiedOn) AS ModifiedOn
FROM (
  SELECT MatchId, ModifiedOn, BetType, NULL AS LeagueId, KickOffTime, FinalHomeScore,
    FinalAwayScore, NULL AS row_id
  FROM match_summary
  UNION ALL
  SELECT matchId, modifiedOn, NULL, leagueId, kickOffTime, finalHomeScore, finalAwayScore, row_id
  FROM match_result
)
GROUP BY MatchId
