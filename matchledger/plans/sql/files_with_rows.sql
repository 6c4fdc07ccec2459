SELECT 'bets' AS feed, file_seq, file_seq AS arrival FROM bets
UNION SELECT 'odds', file_seq, file_seq FROM odds
UNION SELECT 'match_result', file_seq, file_seq FROM match_result
