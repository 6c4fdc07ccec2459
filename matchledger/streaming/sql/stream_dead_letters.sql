SELECT messageId,
  CASE WHEN dead_at IS NOT NULL THEN 'dead' WHEN done_at IS NOT NULL THEN 'done' ELSE 'waiting' END
    AS message_state,
  coalesce(dead_at, done_at, last_at) AS state_at, attempt_count
FROM (
  SELECT messageId, count(*) AS attempt_count, max(attempted_at) AS last_at,
    min(attempted_at) FILTER (succeeded) AS done_at,
    min(attempted_at) FILTER (attempt_no = 3 AND failures_so_far = 3) AS dead_at
  FROM {{numbered_attempts}}
  GROUP BY messageId
)
