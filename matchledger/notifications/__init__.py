"""Message parsing, triage and retry tracking for the file notification queue."""
