-- A key is split into whole UTF-8 sequences, broken ones and plain characters, and decoded by piece.
WITH records AS (
  SELECT delivery_id, generate_subscripts(items, 1) - 1 AS record_no, unnest(items) AS item
  FROM (SELECT delivery_id, json_extract(doc, '$.Records[*]') AS items FROM {{object_bodies}})
)
SELECT delivery_id, record_no::INT AS record_no, item ->> '$.s3.bucket.name' AS bucket,
  item ->> '$.s3.object.key' AS raw_key,
  array_to_string(list_transform(
    regexp_extract_all(replace(item ->> '$.s3.object.key', '+', ' '), '(?is)'
      || '%(?:C[2-9A-F]|D[0-9A-F])%[89AB][0-9A-F]'
      || '|%(?:E0%[AB]|ED%[89]|E[1-9A-CEF]%[89AB])[0-9A-F](?:%[89AB][0-9A-F])?'
      || '|%(?:F0%[9AB]|F4%8|F[1-3]%[89AB])[0-9A-F](?:%[89AB][0-9A-F]){0,2}'
      || '|%[0-9A-F]{2}|.'),
    lambda piece: if(length(piece) = 1, piece, coalesce(try(url_decode(piece)), chr(65533)))
  ), '') AS decoded_key,
  item ->> '$.eventTime' AS event_time, item ->> '$.eventName' AS event_name
FROM records
