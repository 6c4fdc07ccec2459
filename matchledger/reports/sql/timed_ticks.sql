WITH stamps AS (SELECT *, modifiedOn AS text FROM odds)
SELECT *, if(betType = 5, com1, odds1) AS price
FROM {{parsed_stamps}}
WHERE betType IN (5, 11) AND matchId IS NOT NULL AND second IS NOT NULL
