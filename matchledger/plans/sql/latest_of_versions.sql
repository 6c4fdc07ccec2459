-- Needs `versions`: result rows of tracked sports.
SELECT file_seq, matchId AS MatchId, homeId AS HomeId, awayId AS AwayId, eventDate AS EventDate,
  kickOffTime AS KickOffTime, finalHomeScore AS FinalHomeScore, finalAwayScore AS FinalAwayScore,
  htHomeScore AS HtHomeScore, htAwayScore AS HtAwayScore, leagueId AS LeagueId, sportId AS SportId,
  modifiedOn AS ModifiedOn
FROM versions
QUALIFY row_number() OVER (
  PARTITION BY file_seq, matchId ORDER BY modifiedOn DESC NULLS LAST, row_id DESC) = 1
