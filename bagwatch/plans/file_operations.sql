-- Grid of every file of a bag against every run of the bag, each cell
-- pairing the checksums at the run with those at the previous run.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
files AS (
  SELECT DISTINCT bucket, bag, file_name FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL AND file_name IS NOT NULL),
cells AS (
  SELECT r.bucket, r.bag, r.file_name, r.file_md5sum, v.version
  FROM fixity_records r
  JOIN runs v ON r.bucket = v.bucket AND r.bag = v.bag AND r.fixity_date = v.fixity_date
  WHERE r.file_name IS NOT NULL),
pairs AS (
  SELECT f.bucket, f.bag, f.file_name, v.fixity_date,
         p.file_md5sum AS old_md5sum, c.file_md5sum AS new_md5sum
  FROM files f
  JOIN runs v ON f.bucket = v.bucket AND f.bag = v.bag
  LEFT JOIN cells c ON c.bucket = f.bucket AND c.bag = f.bag AND c.file_name = f.file_name
                   AND c.version = v.version
  LEFT JOIN cells p ON p.bucket = f.bucket AND p.bag = f.bag AND p.file_name = f.file_name
                   AND p.version = v.version - 1)
SELECT DISTINCT bucket, bag, file_name, fixity_date, old_md5sum, new_md5sum,
       CASE WHEN old_md5sum = new_md5sum THEN ''
            WHEN old_md5sum IS NULL THEN 'FILE_CREATED'
            WHEN new_md5sum IS NULL THEN 'FILE_DELETED'
            ELSE 'NEW_VERSION_UPLOADED' END AS operation
FROM pairs
WHERE old_md5sum IS NOT NULL OR new_md5sum IS NOT NULL
