SELECT * FROM match_summary
