SELECT delivery_id, bucket, decoded_key,
  if(starts_with(decoded_key, 'book/'), 'kept', 'skipped') AS decision
FROM {{parse_notifications}}
WHERE uri IS NOT NULL
