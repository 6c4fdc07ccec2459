SELECT * EXCLUDE (raw_key) FROM {{message_records}}
