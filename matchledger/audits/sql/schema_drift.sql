WITH entries AS (
  SELECT feed, file_seq, landed_at, feed_size, unnest(file_columns) AS entry
  FROM (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_size
    FROM {{listed_feed_files}} WHERE file_columns IS NOT NULL
  )
)
SELECT feed, entry.name AS column_name, entry.dtype AS dtype, count(DISTINCT file_seq) AS file_count,
  count(DISTINCT file_seq) / any_value(feed_size) AS file_share,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM entries
WHERE entry.name IS NOT NULL
GROUP BY ALL
