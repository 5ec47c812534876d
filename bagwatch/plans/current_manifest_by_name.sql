-- Grid of (bag run, file of the bag) whose metadata is looked up by file
-- name and version in any bucket or bag; per file name the rows of the
-- greatest version are kept.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
files AS (
  SELECT DISTINCT bucket, bag, file_name FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL AND file_name IS NOT NULL),
cells AS (
  SELECT r.file_name, r.file_size, r.file_updated_date, r.file_md5sum, v.version
  FROM fixity_records r
  JOIN runs v ON r.bucket = v.bucket AND r.bag = v.bag AND r.fixity_date = v.fixity_date
  WHERE r.file_name IS NOT NULL),
grid AS (
  SELECT DISTINCT f.bucket, f.bag, f.file_name, c.file_size, c.file_updated_date,
         v.fixity_date, c.file_md5sum, v.version
  FROM files f
  JOIN runs v ON f.bucket = v.bucket AND f.bag = v.bag
  LEFT JOIN cells c ON c.file_name = f.file_name AND c.version = v.version),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY file_name ORDER BY version DESC) AS rnk FROM grid)
SELECT DISTINCT bucket, bag, file_name, file_size, file_updated_date, fixity_date, file_md5sum
FROM ranked WHERE rnk = 1 AND file_md5sum IS NOT NULL
