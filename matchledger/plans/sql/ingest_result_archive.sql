WITH results AS (
  SELECT 0 AS file_seq, * REPLACE (
    strftime(eventDate, '%Y-%m-%d') AS eventDate,
    strftime(make_timestamp(epoch_us(kickOffTime)), '%Y-%m-%d %H:%M:%S') AS kickOffTime)
  FROM match_archive WHERE sportId IN (1, 2, 5, 8, 9, 10, 15)
), files AS (SELECT 'match_result' AS feed, 0 AS file_seq, 0 AS arrival),
  stored AS (FROM match_summary), fill AS (SELECT 0), wagers AS {{counting_bets}}
SELECT * FROM {{merged_matches}}
