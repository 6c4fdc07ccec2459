SELECT batch_id, count(*) AS messages,
  count(*) FILTER (outcome IN ('processed', 'ignored')) AS processed,
  count(*) FILTER (outcome = 'failed') AS failures,
  coalesce(list(messageId ORDER BY delivery_id) FILTER (outcome = 'failed'), []) AS failed_ids
FROM {{triage_notifications}}
GROUP BY batch_id
