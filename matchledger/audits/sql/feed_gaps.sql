SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
  SELECT feed, lag(landed_at) OVER (PARTITION BY feed ORDER BY landed_at) AS gap_start,
    landed_at AS gap_end
  FROM {{listed_feed_files}}
)
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
