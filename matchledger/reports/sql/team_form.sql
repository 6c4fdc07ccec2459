SELECT team_id, MatchId, count(*) OVER form AS form_matches,
  coalesce(sum(earned) OVER form, 0)::BIGINT AS form_points,
  coalesce(sum(scored) OVER form, 0)::BIGINT AS score_for,
  coalesce(sum(conceded) OVER form, 0)::BIGINT AS score_against
FROM {{played_sides}}
WHERE KickOffTime IS NOT NULL
WINDOW form AS (
  PARTITION BY team_id ORDER BY KickOffTime, MatchId ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
