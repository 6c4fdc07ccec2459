SELECT * FROM {{consolidate_from_notifications}}
