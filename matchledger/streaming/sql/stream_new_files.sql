SELECT bucket, decoded_key, feed, delivery_id, messageId, received_at
FROM {{parse_notifications}} JOIN notifications USING (delivery_id, messageId)
WHERE bucket <> '' AND feed IN ('bets', 'odds', 'match_result')
QUALIFY row_number() OVER (PARTITION BY bucket, decoded_key ORDER BY delivery_id) = 1
