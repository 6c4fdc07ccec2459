SELECT file_seq, feed,
  CASE WHEN len(absent) > 0 THEN 'missing' WHEN len(mistyped) > 0 THEN 'wrong_type'
    WHEN len(extra) > 0 THEN 'extra' ELSE 'ok' END AS verdict,
  list_sort(CASE verdict WHEN 'missing' THEN absent WHEN 'wrong_type' THEN mistyped ELSE extra END)
    AS offenders,
  CASE WHEN verdict IN ('ok', 'extra') THEN needed || extra END AS column_order
FROM (
  SELECT *,
    list_filter(needed, lambda name, place:
      dtypes[list_position(names, name)] IS DISTINCT FROM needed_types[place]) AS mistyped,
    list_filter(names, lambda name, place:
      NOT list_contains(needed, name) AND list_position(names, name) = place) AS extra
  FROM {{listed_feed_files}}
  WHERE file_columns IS NOT NULL
)
