SELECT delivery_id, messageId, bucket, raw_key, event_time, event_name, decoded_key,
  's3://' || nullif(bucket, '') || '/' || nullif(decoded_key, '') AS uri,
  string_split(decoded_key, '/')[2] AS feed
FROM notifications LEFT JOIN (FROM {{message_records}} WHERE record_no = 0) USING (delivery_id)
