-- Needs `stamps`, and adds `second`: the epoch time of its column `text`, where that is well-formed.
SELECT * EXCLUDE (parsed),
  CASE WHEN length(text) = 19 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = text
    THEN epoch(parsed)::BIGINT END AS second
FROM (SELECT *, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS parsed FROM stamps)
