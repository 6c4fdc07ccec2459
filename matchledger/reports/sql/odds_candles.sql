SELECT matchId, betType, to_timestamp(floor(second / 900) * 900) AS period_start,
  first(price ORDER BY second, row_id) AS open_price, max(price) AS high_price,
  min(price) AS low_price, last(price ORDER BY second, row_id) AS close_price,
  count(*) AS ticks, count(*) FILTER (liveIndicator) AS live_ticks
FROM {{timed_ticks}}
WHERE price > 1
GROUP BY ALL
