WITH announced AS (
  SELECT bucket, decoded_key AS object_key, n.*
  FROM {{parse_notifications}} JOIN notifications n USING (delivery_id)
  WHERE uri IS NOT NULL
)
SELECT bucket, object_key, file_seq, count(delivery_id) AS deliveries,
  count(DISTINCT messageId) AS messages, min(received_at) AS first_received_at,
  CASE WHEN file_seq IS NULL THEN 'missing' WHEN deliveries = 0 THEN 'unannounced'
    WHEN deliveries = 1 THEN 'once' ELSE 'repeated' END AS file_state
FROM feed_files FULL JOIN announced USING (bucket, object_key)
GROUP BY bucket, object_key, file_seq
