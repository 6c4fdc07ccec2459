SELECT *, sum(arrivals) OVER (ORDER BY period_start)::BIGINT AS backlog
FROM (
  SELECT time_bucket(INTERVAL 1 MINUTE, dead_at) AS period_start, count(*) AS arrivals
  FROM {{dead_letters}}
  GROUP BY ALL
)
