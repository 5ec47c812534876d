-- Every file of a bag against every run of the bag, with its metadata at
-- that run or nulls.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
files AS (
  SELECT DISTINCT bucket, bag, file_name FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL AND file_name IS NOT NULL),
cells AS (
  SELECT r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date, r.file_md5sum, v.version
  FROM fixity_records r
  JOIN runs v ON r.bucket = v.bucket AND r.bag = v.bag AND r.fixity_date = v.fixity_date
  WHERE r.file_name IS NOT NULL)
SELECT DISTINCT v.version, f.bucket, f.bag, f.file_name, c.file_size, c.file_updated_date,
       v.fixity_date, c.file_md5sum
FROM files f
JOIN runs v ON f.bucket = v.bucket AND f.bag = v.bag
LEFT JOIN cells c ON c.bucket = f.bucket AND c.bag = f.bag AND c.file_name = f.file_name
                 AND c.version = v.version
