WITH judged AS (
  SELECT *, SportId IN (1, 2, 5, 8, 9, 10, 15) AND Status IN ('WON', 'LOSE', 'DRAW') AS counts,
    list_filter([Actual_Stake, ActualRate, Winlost], lambda amount:
      NOT regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS bad,
    coalesce(try_cast(Actual_Stake AS DOUBLE), 0) AS stake,
    coalesce(try_cast(ActualRate AS DOUBLE), 0) AS rate,
    coalesce(try_cast(Winlost AS DOUBLE), 0) AS paid
  FROM bets_text
), files AS (
  SELECT 'bets' AS feed, file_seq, file_seq AS arrival
  FROM judged GROUP BY file_seq HAVING count(*) FILTER (counts AND len(bad) > 0) = 0
), wagers AS (
  SELECT file_seq, MatchId, stake * rate AS staked, (stake - paid) * rate AS gained
  FROM judged WHERE counts
), stored AS (FROM match_summary), fill AS (SELECT 0), results AS {{tracked_matches}}
SELECT * FROM {{merged_matches}}
