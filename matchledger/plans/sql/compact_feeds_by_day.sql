SELECT feed,
  coalesce(list_filter(string_split(object_key, '/'),
    lambda segment: regexp_full_match(segment, 'day=[0-9]{8}'))[1][5:], 'unknown') AS feed_day,
  count(*) AS row_count, count(DISTINCT file_seq) AS source_files, count(DISTINCT MatchId) AS matches
FROM (
  SELECT 'bets' AS feed, file_seq, MatchId FROM bets
  UNION ALL SELECT 'odds', file_seq, matchId FROM odds
  UNION ALL SELECT 'match_result', file_seq, matchId FROM match_result
) LEFT JOIN feed_files USING (file_seq)
GROUP BY ALL
