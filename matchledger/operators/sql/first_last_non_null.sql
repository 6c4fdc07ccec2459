SELECT matchId, betType,
  any_value(odds1 ORDER BY modifiedOn ASC NULLS FIRST, row_id) AS first_odds1,
  any_value(odds1 ORDER BY modifiedOn DESC NULLS FIRST, row_id) AS last_odds1,
  any_value(odds2 ORDER BY modifiedOn ASC NULLS FIRST, row_id) AS first_odds2,
  any_value(odds2 ORDER BY modifiedOn DESC NULLS FIRST, row_id) AS last_odds2,
  any_value(com1 ORDER BY modifiedOn ASC NULLS FIRST, row_id) AS first_com1,
  any_value(com1 ORDER BY modifiedOn DESC NULLS FIRST, row_id) AS last_com1,
  any_value(comX ORDER BY modifiedOn ASC NULLS FIRST, row_id) AS first_comx,
  any_value(comX ORDER BY modifiedOn DESC NULLS FIRST, row_id) AS last_comx,
  any_value(com2 ORDER BY modifiedOn ASC NULLS FIRST, row_id) AS first_com2,
  any_value(com2 ORDER BY modifiedOn DESC NULLS FIRST, row_id) AS last_com2
FROM odds
GROUP BY ALL
