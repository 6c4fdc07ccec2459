SELECT time_bucket(INTERVAL 1 HOUR, attempted_at) AS hour_start, count(*) AS attempt_count,
  count(DISTINCT batch_id) AS batch_count, count(*) FILTER (outcome = 'failed') AS failures,
  failures / attempt_count AS error_rate, count(*) FILTER (duration_ms >= 60000) AS timeouts,
  (list(duration_ms ORDER BY duration_ms NULLS LAST))[(count(duration_ms) * 95 + 99) // 100]
    AS p95_duration_ms,
  max(duration_ms) AS max_duration_ms
FROM (SELECT DISTINCT * FROM attempts)
GROUP BY hour_start
