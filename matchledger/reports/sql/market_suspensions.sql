WITH marked AS (
  SELECT *, row_id NOT IN (SELECT row_id FROM {{valid_odds}}) AS is_closed FROM {{timed_ticks}}
), runs AS (
  SELECT *, lead(second) OVER market AS next_second,
    row_number() OVER market
      - row_number() OVER (PARTITION BY matchId, betType, is_closed ORDER BY second, row_id) AS run
  FROM marked
  WINDOW market AS (PARTITION BY matchId, betType ORDER BY second, row_id)
)
SELECT first(row_id ORDER BY second, row_id) AS first_row_id, matchId, betType,
  to_timestamp(min(second)) AS closed_at,
  to_timestamp(last(next_second ORDER BY second, row_id)) AS reopened_at,
  last(next_second ORDER BY second, row_id) - min(second) AS closed_seconds, count(*) AS ticks
FROM runs
WHERE is_closed
GROUP BY matchId, betType, run
