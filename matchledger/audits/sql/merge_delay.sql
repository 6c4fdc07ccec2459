SELECT feed, make_timestamp(epoch_us(landed_at))::DATE AS landed_date, count(*) AS landed_files,
  count(delay) AS merged_files, avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (
  SELECT feed, landed_at, (floor(epoch(received_at)) - floor(epoch(landed_at)))::BIGINT AS delay
  FROM {{listed_feed_files}}
  LEFT JOIN {{delivered_files}} USING (feed, file_seq)
  LEFT JOIN notifications ON delivery_id = arrival
)
GROUP BY ALL
