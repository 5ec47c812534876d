-- Listing now against the current manifest: what the next run would change.
WITH latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL
  GROUP BY bucket, bag),
cm AS (
  SELECT DISTINCT r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date,
         r.fixity_date, r.file_md5sum
  FROM fixity_records r
  JOIN latest l ON r.bucket = l.bucket AND r.bag = l.bag AND r.fixity_date = l.fixity_date
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL),
listing AS (SELECT DISTINCT bucket, name, md5_hash FROM raw_objects),
now AS (
  SELECT bucket, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag, name AS file_name,
         CASE WHEN regexp_full_match(replace(replace(md5_hash, '-', '+'), '_', '/'),
                 '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
             AND length(md5_hash) > 0
            THEN lower(hex(from_base64(replace(replace(md5_hash, '-', '+'), '_', '/')))) END AS md5sum
  FROM listing),
now_held AS (SELECT DISTINCT bucket, bag, file_name, md5sum FROM now WHERE bag <> '' AND md5sum IS NOT NULL),
keys AS (SELECT bucket, bag, file_name FROM now_held UNION SELECT bucket, bag, file_name FROM cm),
pairs AS (
  SELECT k.bucket, k.bag, k.file_name, c.file_md5sum AS old_md5sum, n.md5sum AS new_md5sum
  FROM keys k
  LEFT JOIN cm c ON c.bucket = k.bucket AND c.bag = k.bag AND c.file_name = k.file_name
  LEFT JOIN now_held n ON n.bucket = k.bucket AND n.bag = k.bag AND n.file_name = k.file_name)
SELECT DISTINCT bucket, bag, file_name, old_md5sum, new_md5sum,
       CASE WHEN old_md5sum IS NULL THEN 'FILE_CREATED'
            WHEN new_md5sum IS NULL THEN 'FILE_DELETED'
            ELSE 'NEW_VERSION_UPLOADED' END AS operation
FROM pairs WHERE old_md5sum IS DISTINCT FROM new_md5sum
