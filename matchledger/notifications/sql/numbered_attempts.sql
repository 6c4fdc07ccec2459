SELECT *, outcome IN ('processed', 'skipped', 'ignored') AS succeeded,
  row_number() OVER tries AS attempt_no,
  count(*) FILTER (outcome = 'failed') OVER tries AS failures_so_far
FROM (SELECT DISTINCT * FROM attempts)
WINDOW tries AS (PARTITION BY messageId ORDER BY attempted_at, attempt_id)
