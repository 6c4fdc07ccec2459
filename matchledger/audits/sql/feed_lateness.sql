WITH stamps AS (
  SELECT 'odds' AS feed, file_seq, modifiedOn AS text FROM odds
  UNION ALL SELECT 'match_result', file_seq, modifiedOn FROM match_result
), lags AS (
  SELECT feed, make_timestamp(epoch_us(landed_at)) AS landed,
    epoch(date_trunc('second', landed))::BIGINT - second AS lag
  FROM {{parsed_stamps}} JOIN feed_files USING (file_seq)
)
SELECT feed, landed::DATE AS landed_date, count(*) AS row_count,
  count(*) - count(lag) AS untimed_rows, count(*) FILTER (lag > 21600) AS late_rows,
  avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM lags
GROUP BY ALL
