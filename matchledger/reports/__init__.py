"""Team, turnover and price reports built from the match table and the feeds."""
