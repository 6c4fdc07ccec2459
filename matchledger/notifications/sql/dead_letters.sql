SELECT messageId, attempted_at AS dead_at, error_text
FROM {{numbered_attempts}}
WHERE attempt_no = 3 AND failures_so_far = 3
