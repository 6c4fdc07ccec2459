SELECT delivery_id, messageId, doc ->> '$.id' AS event_id, doc ->> '$.time' AS event_time,
  doc ->> '$.detail.bucket.name' AS bucket, doc ->> '$.detail.object.key' AS object_key,
  (doc ->> '$.detail.object.size')::BIGINT AS size_bytes, doc ->> '$.detail.object.etag' AS etag
FROM {{object_bodies}}
WHERE json_type(doc, '$.detail') <> 'NULL'
