-- One line per bag: runs, first and last run, files ever, files and bytes now.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL
  GROUP BY bucket, bag),
cm AS (
  SELECT DISTINCT r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date,
         r.fixity_date, r.file_md5sum
  FROM fixity_records r
  JOIN latest l ON r.bucket = l.bucket AND r.bag = l.bag AND r.fixity_date = l.fixity_date
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL)
SELECT v.bucket, v.bag, count(*) AS n_runs, min(v.fixity_date) AS first_fixity_date,
       max(v.fixity_date) AS last_fixity_date,
       (SELECT count(DISTINCT file_name) FROM fixity_records r WHERE r.bucket = v.bucket AND r.bag = v.bag) AS n_ever_files,
       (SELECT count(DISTINCT file_name) FROM cm WHERE cm.bucket = v.bucket AND cm.bag = v.bag) AS n_files,
       (SELECT coalesce(sum(file_size), 0) FROM cm WHERE cm.bucket = v.bucket AND cm.bag = v.bag) AS total_bytes
FROM runs v GROUP BY v.bucket, v.bag
