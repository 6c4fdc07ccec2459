WITH versions AS {{tracked_matches}}
SELECT * EXCLUDE (ModifiedOn) FROM {{latest_of_versions}}
