SELECT matchId AS MatchId, a.file_seq AS applied_file_seq, a.modifiedOn AS applied_modified,
  n.file_seq AS newest_file_seq, n.modifiedOn AS newest_modified,
  coalesce(a.finalHomeScore <> n.finalHomeScore OR a.finalAwayScore <> n.finalAwayScore
    OR a.htHomeScore <> n.htHomeScore OR a.htAwayScore <> n.htAwayScore, false) AS score_conflict
FROM (
  SELECT matchId, last(r ORDER BY file_seq, modifiedOn NULLS FIRST, row_id) AS a,
    last(r ORDER BY modifiedOn NULLS FIRST, file_seq, row_id) AS n
  FROM {{tracked_matches}} r
  WHERE matchId IS NOT NULL
  GROUP BY matchId
)
WHERE a.row_id <> n.row_id
