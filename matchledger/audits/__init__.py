"""Data quality audits of the feeds, the landing area, the match table and data lost in merges."""
