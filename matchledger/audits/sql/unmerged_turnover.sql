SELECT MatchId,
  CASE WHEN verdict IS NULL THEN 'unlisted' WHEN verdict = 'ok' THEN 'missed' ELSE 'quarantined' END
    AS cause,
  count(DISTINCT file_seq) AS files, sum(staked) AS turnover, sum(gained) AS winlost
FROM {{counting_bets}} LEFT JOIN (FROM {{quarantine_files}} WHERE feed = 'bets') USING (file_seq)
WHERE MatchId IS NOT NULL
  AND file_seq NOT IN (SELECT file_seq FROM {{delivered_files}} WHERE feed = 'bets')
GROUP BY ALL
