SELECT delivery_id, raw_key, decoded_key, uri FROM {{parse_notifications}} WHERE uri IS NOT NULL
