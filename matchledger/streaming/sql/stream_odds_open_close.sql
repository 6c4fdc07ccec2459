WITH fill AS (SELECT 0), ticks AS (SELECT * REPLACE (0 AS file_seq) FROM {{valid_odds}})
SELECT * EXCLUDE (file_seq) FROM {{open_close_of_ticks}} WHERE MatchId IS NOT NULL
