WITH counted AS {{counting_bets}}, net AS (
  SELECT MatchId, sum(staked) AS staked, sum(gained) AS gained
  FROM (
    SELECT DISTINCT * FROM counted c
    WHERE file_seq = (SELECT max(file_seq) FROM bets b WHERE b.BetId = c.BetId)
    UNION ALL
    SELECT * FROM counted WHERE BetId IS NULL
  )
  GROUP BY MatchId
)
SELECT MatchId, sum(c.staked) AS gross_turnover, sum(c.gained) AS gross_winlost,
  coalesce(any_value(net.staked), 0) AS net_turnover,
  coalesce(any_value(net.gained), 0) AS net_winlost
FROM counted c LEFT JOIN net USING (MatchId)
WHERE MatchId IS NOT NULL
GROUP BY MatchId
