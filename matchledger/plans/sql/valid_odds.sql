SELECT * FROM odds
WHERE CASE betType
  WHEN 5 THEN com1 <> 0.01 OR comX <> 0.01 OR com2 <> 0.01
  WHEN 11 THEN odds1 <> 0.01 OR odds2 <> 0.01
END
