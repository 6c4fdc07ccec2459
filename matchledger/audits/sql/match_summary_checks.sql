SELECT * FROM (
  SELECT MatchId, unnest([
    CASE WHEN HomeId = AwayId THEN 'same_team' END,
    CASE WHEN HtHomeScore < 0 OR HtAwayScore < 0 OR FinalHomeScore < 0 OR FinalAwayScore < 0
      THEN 'negative_score' END,
    CASE WHEN HtHomeScore > FinalHomeScore OR HtAwayScore > FinalAwayScore
      THEN 'half_above_final' END,
    CASE WHEN (FinalHomeScore IS NULL) <> (FinalAwayScore IS NULL) THEN 'one_final_score' END,
    CASE WHEN TurnOver_SGD < 0 THEN 'negative_turnover' END,
    CASE WHEN TurnOver_SGD > 0 AND SportId IS NULL THEN 'money_without_match' END,
    CASE WHEN 0.01 IN (FirstOdds1, FirstOdds2, FirstCom1, FirstCom2, FirstComx,
      LastOdds1, LastOdds2, LastCom1, LastCom2, LastComx) THEN 'placeholder_price' END,
    CASE WHEN LastOddsId IS NOT NULL AND LastOdds1 = 0 AND LastOdds2 = 0 AND LastCom1 = 0
      AND LastCom2 = 0 AND LastComx = 0 THEN 'last_prices_wiped' END
  ]) AS rule_name
  FROM match_summary
)
WHERE MatchId IS NOT NULL AND rule_name IS NOT NULL
