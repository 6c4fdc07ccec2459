WITH states AS (
  SELECT *,
    struct_pack(kickOffTime, htHomeScore, htAwayScore, finalHomeScore, finalAwayScore) AS state
  FROM {{tracked_matches}}
  WHERE matchId IS NOT NULL AND modifiedOn IS NOT NULL
), starts AS (
  FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY matchId ORDER BY modifiedOn, row_id)
)
SELECT matchId AS MatchId, row_number() OVER versions AS version_no, kickOffTime AS KickOffTime,
  htHomeScore AS HtHomeScore, htAwayScore AS HtAwayScore, finalHomeScore AS FinalHomeScore,
  finalAwayScore AS FinalAwayScore, modifiedOn AS valid_from,
  lead(modifiedOn) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY matchId ORDER BY modifiedOn, row_id)
