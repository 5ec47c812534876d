-- Life of each file with an MD5 somewhere in the ledger.
WITH latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL
  GROUP BY bucket, bag),
cm AS (
  SELECT DISTINCT r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date,
         r.fixity_date, r.file_md5sum
  FROM fixity_records r
  JOIN latest l ON r.bucket = l.bucket AND r.bag = l.bag AND r.fixity_date = l.fixity_date
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL)
SELECT bucket, bag, file_name, min(fixity_date) AS first_seen, max(fixity_date) AS last_seen,
       count(DISTINCT file_md5sum) AS n_md5, count(DISTINCT fixity_date) AS n_runs_present,
       EXISTS (SELECT 1 FROM cm WHERE cm.bucket = r.bucket AND cm.bag = r.bag AND cm.file_name = r.file_name) AS is_current
FROM fixity_records r
WHERE bucket IS NOT NULL AND bag IS NOT NULL AND file_name IS NOT NULL AND fixity_date IS NOT NULL
  AND file_md5sum IS NOT NULL
GROUP BY bucket, bag, file_name
