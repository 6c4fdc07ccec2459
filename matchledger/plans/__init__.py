"""The batch jobs that maintain the match table, and the plans they are built from."""
