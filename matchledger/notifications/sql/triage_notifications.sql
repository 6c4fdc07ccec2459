WITH judged AS (
  SELECT n.delivery_id, n.messageId, n.batch_id, f.file_seq,
    CASE
      WHEN doc IS NULL THEN ['failed', 'bad_body']
      WHEN coalesce(json_array_length(doc, '$.Records'), 0) = 0 THEN ['skipped', 'no_records']
      WHEN p.uri IS NULL THEN ['failed', 'no_location']
      WHEN p.feed IS NULL THEN ['failed', 'no_feed']
      WHEN p.feed NOT IN ('bets', 'odds', 'match_result') THEN ['ignored', 'other_feed']
      WHEN f.file_seq IS NULL THEN ['failed', 'missing_file']
      WHEN q.verdict <> 'ok' THEN ['failed', 'bad_file']
      ELSE ['processed']
    END AS ruling
  FROM {{object_bodies}} n
  JOIN {{parse_notifications}} p USING (delivery_id)
  LEFT JOIN feed_files f ON f.bucket = p.bucket AND f.object_key = p.decoded_key
  LEFT JOIN {{quarantine_files}} q ON q.file_seq = f.file_seq
)
SELECT delivery_id, messageId, batch_id, ruling[1] AS outcome, ruling[2] AS reason,
  CASE WHEN coalesce(ruling[2], 'bad_file') = 'bad_file' THEN file_seq END AS file_seq
FROM judged
