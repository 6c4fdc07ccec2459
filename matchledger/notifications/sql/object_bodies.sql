-- The deliveries, with `doc` set only where the body is a JSON object.
SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
FROM notifications
