SELECT delivery_id, decoded_key, feed,
  coalesce(feed IN ('bets', 'odds', 'match_result'), false) AS is_merged
FROM {{parse_notifications}}
WHERE uri IS NOT NULL
