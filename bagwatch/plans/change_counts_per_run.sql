-- Operation counts at every run.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
cells AS (
  SELECT r.*, v.version
  FROM fixity_records r
  JOIN runs v ON r.bucket = v.bucket AND r.bag = v.bag AND r.fixity_date = v.fixity_date
  WHERE r.file_name IS NOT NULL),
files AS (
  SELECT DISTINCT bucket, bag, file_name FROM cells),
pairs AS (
  SELECT f.bucket, f.bag, f.file_name, v.fixity_date, v.version,
         p.file_md5sum AS old_md5sum, c.file_md5sum AS new_md5sum
  FROM files f
  JOIN runs v ON f.bucket = v.bucket AND f.bag = v.bag
  LEFT JOIN cells c ON c.bucket = f.bucket AND c.bag = f.bag AND c.file_name = f.file_name
                   AND c.version = v.version
  LEFT JOIN cells p ON p.bucket = f.bucket AND p.bag = f.bag AND p.file_name = f.file_name
                   AND p.version = v.version - 1),
ops AS (
  SELECT DISTINCT bucket, bag, file_name, fixity_date, version, old_md5sum, new_md5sum,
         CASE WHEN old_md5sum = new_md5sum THEN ''
              WHEN old_md5sum IS NULL THEN 'FILE_CREATED'
              WHEN new_md5sum IS NULL THEN 'FILE_DELETED'
              ELSE 'NEW_VERSION_UPLOADED' END AS operation
  FROM pairs WHERE old_md5sum IS NOT NULL OR new_md5sum IS NOT NULL)
SELECT v.bucket, v.bag, v.fixity_date, v.version,
       count(o.operation) FILTER (WHERE o.operation = 'FILE_CREATED') AS n_created,
       count(o.operation) FILTER (WHERE o.operation = 'FILE_DELETED') AS n_deleted,
       count(o.operation) FILTER (WHERE o.operation = 'NEW_VERSION_UPLOADED') AS n_new_version,
       count(o.operation) FILTER (WHERE o.operation = '') AS n_unchanged
FROM runs v LEFT JOIN ops o ON o.bucket = v.bucket AND o.bag = v.bag AND o.fixity_date = v.fixity_date
GROUP BY v.bucket, v.bag, v.fixity_date, v.version
