-- Changes after a bag's first run without a fitting event since the run before.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         lag(fixity_date) OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS previous_fixity_date
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL)),
held AS (
  SELECT DISTINCT bucket, bag, file_name, fixity_date, file_md5sum FROM fixity_records WHERE file_name IS NOT NULL),
pairs AS (
  SELECT r.bucket, r.bag, n.file_name, r.fixity_date, r.previous_fixity_date, o.file_md5sum AS old, n.file_md5sum AS new
  FROM runs r
  JOIN held n ON n.bucket = r.bucket AND n.bag = r.bag AND n.fixity_date = r.fixity_date
  LEFT JOIN held o ON o.bucket = r.bucket AND o.bag = r.bag AND o.fixity_date = r.previous_fixity_date AND o.file_name = n.file_name
  UNION ALL
  SELECT r.bucket, r.bag, o.file_name, r.fixity_date, r.previous_fixity_date, o.file_md5sum, NULL
  FROM runs r
  JOIN held o ON o.bucket = r.bucket AND o.bag = r.bag AND o.fixity_date = r.previous_fixity_date
  WHERE NOT EXISTS (SELECT 1 FROM held n WHERE n.bucket = r.bucket AND n.bag = r.bag AND n.fixity_date = r.fixity_date AND n.file_name = o.file_name)),
changes AS (
  SELECT DISTINCT bucket, bag, file_name, fixity_date,
         CASE WHEN old IS NULL THEN 'FILE_CREATED' WHEN new IS NULL THEN 'FILE_DELETED' ELSE 'NEW_VERSION_UPLOADED' END AS operation,
         previous_fixity_date
  FROM pairs WHERE previous_fixity_date IS NOT NULL AND old IS DISTINCT FROM new)
SELECT * FROM changes c
WHERE NOT EXISTS (
  SELECT 1 FROM notifications e
  WHERE e.resource_name = 'projects/_/buckets/' || c.bucket || '/objects/' || c.file_name
    AND e.event_time > c.previous_fixity_date AND e.event_time <= c.fixity_date
    AND CASE WHEN c.operation = 'FILE_DELETED' THEN e.event_type IN ('object.archive', 'object.delete')
             ELSE e.event_type = 'object.finalize' END)
