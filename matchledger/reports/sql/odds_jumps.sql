SELECT row_id, matchId, betType, liveIndicator, price, lag(price) OVER market AS previous_price,
  second - lag(second) OVER market AS seconds_between
FROM {{timed_ticks}}
WHERE price > 1
WINDOW market AS (PARTITION BY matchId, betType ORDER BY second, row_id)
QUALIFY greatest(price, previous_price) >= 1.25 * least(price, previous_price)
