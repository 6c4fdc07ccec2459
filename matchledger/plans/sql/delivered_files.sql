SELECT feed, file_seq, min(delivery_id) AS arrival, count(*) AS deliveries
FROM {{triage_notifications}} JOIN {{quarantine_files}} USING (file_seq)
WHERE outcome = 'processed'
GROUP BY ALL
