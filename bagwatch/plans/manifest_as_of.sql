-- The current manifest restricted to runs at or before 2025-07-01 00:00 UTC.
WITH ledger AS (
  SELECT * FROM fixity_records WHERE fixity_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00'),
latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM ledger
  WHERE bucket IS NOT NULL AND bag IS NOT NULL
  GROUP BY bucket, bag)
SELECT DISTINCT r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date,
       r.fixity_date, r.file_md5sum
FROM ledger r
JOIN latest l ON r.bucket = l.bucket AND r.bag = l.bag AND r.fixity_date = l.fixity_date
WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL
