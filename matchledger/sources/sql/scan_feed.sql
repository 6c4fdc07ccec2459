SELECT file_seq, matchId, oddsId, betType, liveIndicator, odds1, odds2, com1, comX, com2, modifiedOn
FROM odds
