-- Per bucket and month end, the manifest as of that instant.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
ends AS (SELECT month, CAST(month AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS m FROM months),
states AS (
  SELECT e.month, v.bucket, v.bag, max(v.fixity_date) AS fixity_date
  FROM ends e JOIN runs v ON v.fixity_date <= e.m GROUP BY ALL),
rows AS (
  SELECT DISTINCT s.month, r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date, r.fixity_date, r.file_md5sum
  FROM states s JOIN fixity_records r ON r.bucket = s.bucket AND r.bag = s.bag AND r.fixity_date = s.fixity_date
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL)
SELECT s.bucket, s.month, count(DISTINCT s.bag) AS n_bags,
       (SELECT count(DISTINCT (x.bag, x.file_name)) FROM rows x WHERE x.bucket = s.bucket AND x.month = s.month) AS n_files,
       (SELECT sum(x.file_size) FROM rows x WHERE x.bucket = s.bucket AND x.month = s.month) AS total_bytes
FROM states s GROUP BY s.bucket, s.month
