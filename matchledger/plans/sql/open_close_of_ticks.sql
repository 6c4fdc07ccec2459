-- Needs `ticks`: valid odds rows, and `fill`: one row with the price that stands for a missing one.
SELECT file_seq, matchId AS MatchId, first_type AS BetType,
  opening.oddsId AS FirstOddsId,
  closing.oddsId AS LastOddsId,
  coalesce(opening.odds1, (FROM fill)) AS FirstOdds1,
  coalesce(closing.odds1, (FROM fill)) AS LastOdds1,
  coalesce(opening.odds2, (FROM fill)) AS FirstOdds2,
  coalesce(closing.odds2, (FROM fill)) AS LastOdds2,
  coalesce(opening.com1, (FROM fill)) AS FirstCom1,
  coalesce(opening.com2, (FROM fill)) AS FirstCom2,
  coalesce(opening.comX, (FROM fill)) AS FirstComx,
  coalesce(closing.com1, (FROM fill)) AS LastCom1,
  coalesce(closing.com2, (FROM fill)) AS LastCom2,
  coalesce(closing.comX, (FROM fill)) AS LastComx,
  newest AS ModifiedOn
FROM (
  SELECT file_seq, matchId, max(modifiedOn) AS newest,
    first(betType ORDER BY modifiedOn NULLS FIRST, row_id) AS first_type,
    first(t ORDER BY modifiedOn NULLS FIRST, row_id) FILTER (NOT liveIndicator) AS opening,
    last(t ORDER BY modifiedOn NULLS FIRST, row_id) FILTER (liveIndicator) AS closing
  FROM ticks t
  GROUP BY ALL
)
