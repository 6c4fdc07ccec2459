WITH fill AS (SELECT 0), ticks AS {{valid_odds}}
SELECT * FROM {{open_close_of_ticks}}
