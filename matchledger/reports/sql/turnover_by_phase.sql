WITH states AS (
  SELECT matchId, second * 1000000 AS since, arg_max(liveIndicator, row_id) AS is_live
  FROM {{timed_ticks}} WHERE liveIndicator IS NOT NULL GROUP BY ALL
)
SELECT b.MatchId,
  CASE WHEN is_live THEN 'live' WHEN NOT is_live THEN 'pre_match' ELSE 'unknown' END AS phase,
  count(*) AS bet_rows, sum(staked) AS turnover, sum(gained) AS winlost
FROM {{counting_bets}} b
ASOF LEFT JOIN states s ON s.matchId = b.MatchId AND epoch_us(b.PlacedOn) >= s.since
WHERE b.MatchId IS NOT NULL
GROUP BY ALL
