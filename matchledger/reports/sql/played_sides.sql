-- Every played match from the point of view of each of its teams.
SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS earned
FROM (
  SELECT *, HomeId AS team_id, AwayId AS opponent_id, FinalHomeScore AS scored,
    FinalAwayScore AS conceded
  FROM match_summary
  UNION ALL
  SELECT *, AwayId, HomeId, FinalAwayScore, FinalHomeScore FROM match_summary
)
WHERE MatchId IS NOT NULL AND HomeId <> AwayId AND scored IS NOT NULL AND conceded IS NOT NULL
