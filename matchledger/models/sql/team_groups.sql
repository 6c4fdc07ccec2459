WITH RECURSIVE links AS (
  SELECT DISTINCT unnest([HomeId, AwayId]) AS team_id, unnest([AwayId, HomeId]) AS other_id
  FROM match_summary
  WHERE MatchId IS NOT NULL AND HomeId IS NOT NULL AND AwayId IS NOT NULL
), reached(team_id, origin) AS (
  SELECT team_id, team_id FROM links GROUP BY team_id HAVING min(other_id) >= team_id
  UNION
  SELECT other_id, origin FROM reached JOIN links USING (team_id) WHERE origin < other_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT team_id, min(origin) AS group_id FROM reached GROUP BY team_id)
