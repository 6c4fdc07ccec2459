WITH stored AS (FROM match_summary WHERE false),
  files AS (FROM {{files_with_rows}} WHERE feed = 'odds')
SELECT MatchId,
  m.FirstOddsId IS DISTINCT FROM w.FirstOddsId
    OR m.FirstOdds1 IS DISTINCT FROM w.FirstOdds1
    OR m.FirstOdds2 IS DISTINCT FROM w.FirstOdds2
    OR m.FirstCom1 IS DISTINCT FROM w.FirstCom1
    OR m.FirstCom2 IS DISTINCT FROM w.FirstCom2
    OR m.FirstComx IS DISTINCT FROM w.FirstComx AS opening_differs,
  m.LastOddsId IS DISTINCT FROM w.LastOddsId
    OR m.LastOdds1 IS DISTINCT FROM w.LastOdds1
    OR m.LastOdds2 IS DISTINCT FROM w.LastOdds2
    OR m.LastCom1 IS DISTINCT FROM w.LastCom1
    OR m.LastCom2 IS DISTINCT FROM w.LastCom2
    OR m.LastComx IS DISTINCT FROM w.LastComx AS last_differs,
  m.FirstOddsId AS merged_first_id, w.FirstOddsId AS whole_first_id,
  m.LastOddsId AS merged_last_id, w.LastOddsId AS whole_last_id
FROM {{merged_feeds}} m JOIN {{stream_odds_open_close}} w USING (MatchId)
WHERE opening_differs OR last_differs
