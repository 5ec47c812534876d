-- Recorded files that the listing lacks or holds with another MD5, with a copy elsewhere.
WITH latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL
  GROUP BY bucket, bag),
recorded AS (
  SELECT DISTINCT r.bucket, r.bag, r.file_name, r.file_md5sum
  FROM fixity_records r
  JOIN latest l ON r.bucket = l.bucket AND r.bag = l.bag AND r.fixity_date = l.fixity_date
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL),
listed AS (
  SELECT DISTINCT bucket, name,
       CASE WHEN regexp_full_match(replace(replace(md5_hash, '-', '+'), '_', '/'),
                 '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
             AND length(md5_hash) > 0
            THEN lower(hex(from_base64(replace(replace(md5_hash, '-', '+'), '_', '/')))) END AS md5sum
  FROM raw_objects),
lost AS (
  SELECT r.*, CASE WHEN count(l.name) = 0 THEN 'missing' ELSE 'changed' END AS state
  FROM recorded r LEFT JOIN listed l ON l.bucket = r.bucket AND l.name = r.file_name
  GROUP BY r.bucket, r.bag, r.file_name, r.file_md5sum
  HAVING count(l.name) = 0 OR (count(l.md5sum) = count(*) AND NOT bool_or(l.md5sum = r.file_md5sum)))
SELECT o.bucket, o.bag, o.file_name, o.file_md5sum, o.state, count(c.name) AS n_copies,
       (min({'bucket': c.bucket, 'name': c.name}) FILTER (c.name IS NOT NULL)).bucket AS source_bucket,
       (min({'bucket': c.bucket, 'name': c.name}) FILTER (c.name IS NOT NULL)).name AS source_name
FROM lost o LEFT JOIN listed c ON c.md5sum = o.file_md5sum
GROUP BY o.bucket, o.bag, o.file_name, o.file_md5sum, o.state
