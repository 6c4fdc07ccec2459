WITH versions AS (SELECT * REPLACE (0 AS file_seq) FROM {{tracked_matches}})
SELECT * EXCLUDE (file_seq) FROM {{latest_of_versions}} WHERE MatchId IS NOT NULL
