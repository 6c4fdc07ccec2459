WITH tries AS {{numbered_attempts}}, moves AS (
  SELECT min(sent_at) AS moved_at, 1 AS change FROM tries GROUP BY messageId
  UNION ALL
  SELECT min(attempted_at), -1 FROM tries WHERE succeeded OR attempt_no = 3 GROUP BY messageId
)
SELECT *, sum(entered - departed) OVER (ORDER BY hour_start)::BIGINT AS depth
FROM (
  SELECT time_bucket(INTERVAL 1 HOUR, moved_at) AS hour_start,
    count(*) FILTER (change = 1) AS entered, count(*) FILTER (change = -1) AS departed
  FROM moves
  GROUP BY ALL
)
