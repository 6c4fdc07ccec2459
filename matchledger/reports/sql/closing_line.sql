WITH starts AS (
  WITH stamps AS (SELECT *, kickOffTime AS text FROM match_result)
  SELECT matchId, last(second ORDER BY modifiedOn NULLS FIRST, row_id) AS start
  FROM {{parsed_stamps}} WHERE second IS NOT NULL GROUP BY matchId
), held AS (
  SELECT *, coalesce(lead(second) OVER (PARTITION BY matchId, betType ORDER BY second, row_id), start)
    - second AS weight
  FROM {{timed_ticks}} JOIN starts USING (matchId)
  WHERE price > 1 AND second < start
)
SELECT matchId, betType, to_timestamp(start) AS kick_off, to_timestamp(max(second)) AS closing_at,
  last(price ORDER BY second, row_id) AS closing_price,
  sum(price * weight) / sum(weight) AS mean_price
FROM held
GROUP BY ALL
