WITH versions AS (SELECT * REPLACE (0 AS file_seq) FROM {{tracked_matches}})
SELECT s.* REPLACE (
  coalesce(d.MatchId, s.MatchId) AS MatchId,
  coalesce(d.HomeId, s.HomeId) AS HomeId,
  coalesce(d.AwayId, s.AwayId) AS AwayId,
  coalesce(d.HtHomeScore, s.HtHomeScore) AS HtHomeScore,
  coalesce(d.HtAwayScore, s.HtAwayScore) AS HtAwayScore,
  coalesce(d.FinalHomeScore, s.FinalHomeScore) AS FinalHomeScore,
  coalesce(d.FinalAwayScore, s.FinalAwayScore) AS FinalAwayScore,
  coalesce(d.EventDate, s.EventDate) AS EventDate,
  coalesce(d.KickOffTime, s.KickOffTime) AS KickOffTime,
  coalesce(d.LeagueId, s.LeagueId) AS LeagueId,
  coalesce(d.SportId, s.SportId) AS SportId)
FROM match_summary s FULL JOIN {{latest_of_versions}} d ON s.MatchId = d.MatchId
