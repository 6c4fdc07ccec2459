WITH leagues AS (
  SELECT matchId, any_value(leagueId ORDER BY modifiedOn DESC NULLS LAST, row_id DESC) AS league
  FROM match_result GROUP BY matchId
)
SELECT league AS LeagueId, time_bucket(INTERVAL 1 HOUR, PlacedOn) AS hour_start,
  count(*) AS bet_rows, sum(staked) AS turnover
FROM {{counting_bets}} LEFT JOIN leagues USING (MatchId)
WHERE PlacedOn IS NOT NULL
GROUP BY ALL
