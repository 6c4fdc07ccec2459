WITH d AS (
  FROM match_archive QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY row_id DESC) = 1
)
SELECT coalesce(s.MatchId, d.matchId) AS MatchId, s.LeagueId, s.TurnOver_SGD,
  coalesce(d.finalHomeScore, s.FinalHomeScore) AS FinalHomeScore,
  coalesce(d.finalAwayScore, s.FinalAwayScore) AS FinalAwayScore, d.venue
FROM match_summary s FULL JOIN d ON s.MatchId = d.matchId
