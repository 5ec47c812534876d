-- Checksum changed between consecutive runs with equal size and update time.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
cells AS (
  SELECT r.*, v.version
  FROM fixity_records r
  JOIN runs v ON r.bucket = v.bucket AND r.bag = v.bag AND r.fixity_date = v.fixity_date
  WHERE r.file_name IS NOT NULL)
SELECT DISTINCT n.bucket, n.bag, n.file_name, n.fixity_date, o.file_md5sum AS old_md5sum,
       n.file_md5sum AS new_md5sum, n.file_size, n.file_updated_date
FROM cells n JOIN cells o
  ON o.bucket = n.bucket AND o.bag = n.bag AND o.file_name = n.file_name AND o.version = n.version - 1
WHERE n.file_md5sum IS NOT NULL AND o.file_md5sum IS NOT NULL
  AND n.file_size IS NOT NULL AND o.file_size IS NOT NULL
  AND n.file_updated_date IS NOT NULL AND o.file_updated_date IS NOT NULL
  AND n.file_md5sum <> o.file_md5sum AND n.file_size = o.file_size
  AND n.file_updated_date = o.file_updated_date
