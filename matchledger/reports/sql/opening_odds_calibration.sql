SELECT SportId, selection, least(floor(price * 2) / 2, 10) AS price_band, count(*) AS selections,
  count(*) FILTER (won) AS wins, wins / selections AS win_rate, avg(1 / price) AS implied_rate,
  coalesce(sum(price) FILTER (won), 0) / selections AS payout_rate
FROM (
  SELECT SportId, unnest(['home', 'draw', 'away']) AS selection,
    unnest([FirstCom1, FirstComx, FirstCom2]) AS price,
    unnest([1, 0, -1]) = sign(FinalHomeScore - FinalAwayScore) AS won
  FROM match_summary
  WHERE MatchId IS NOT NULL AND FirstCom1 > 1 AND FirstComx > 1 AND FirstCom2 > 1
)
WHERE won IS NOT NULL
GROUP BY SportId, selection, price_band
