-- Net change of each file between the states at 2025-01-01 and 2026-01-01 UTC.
WITH s_from AS (
  SELECT r.bucket, r.bag, r.file_name, r.file_md5sum FROM fixity_records r
  WHERE r.file_name IS NOT NULL AND r.fixity_date = (
    SELECT max(fixity_date) FROM fixity_records x
    WHERE x.bucket = r.bucket AND x.bag = r.bag AND x.fixity_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00')),
s_to AS (
  SELECT r.bucket, r.bag, r.file_name, r.file_md5sum FROM fixity_records r
  WHERE r.file_name IS NOT NULL AND r.fixity_date = (
    SELECT max(fixity_date) FROM fixity_records x
    WHERE x.bucket = r.bucket AND x.bag = r.bag AND x.fixity_date <= TIMESTAMPTZ '2026-01-01 00:00:00+00')),
keys AS (SELECT DISTINCT bucket, bag, file_name FROM s_from UNION SELECT DISTINCT bucket, bag, file_name FROM s_to),
olds AS (SELECT k.*, f.file_md5sum AS old_md5sum FROM keys k LEFT JOIN s_from f
         ON f.bucket = k.bucket AND f.bag = k.bag AND f.file_name = k.file_name),
pairs AS (SELECT o.bucket, o.bag, o.file_name, o.old_md5sum, t.file_md5sum AS new_md5sum FROM olds o LEFT JOIN s_to t
          ON t.bucket = o.bucket AND t.bag = o.bag AND t.file_name = o.file_name)
SELECT DISTINCT bucket, bag, file_name, old_md5sum, new_md5sum,
       CASE WHEN old_md5sum IS NULL THEN 'FILE_CREATED'
            WHEN new_md5sum IS NULL THEN 'FILE_DELETED'
            ELSE 'NEW_VERSION_UPLOADED' END AS operation
FROM pairs
WHERE NOT (old_md5sum IS NULL AND new_md5sum IS NULL) AND old_md5sum IS DISTINCT FROM new_md5sum
