-- Stored manifest lines against each bag's latest run.
WITH latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL
  GROUP BY bucket, bag),
recorded AS (
  SELECT DISTINCT r.bucket, r.bag, r.file_name, r.file_md5sum
  FROM fixity_records r
  JOIN latest l ON r.bucket = l.bucket AND r.bag = l.bag AND r.fixity_date = l.fixity_date
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL),
written AS (
  SELECT DISTINCT bucket, bag, line, regexp_matches(line, '(?s).\t[0-9a-f]{32}$') AS readable
  FROM manifest_files WHERE line <> ''),
stored AS (
  SELECT bucket, bag, left(line, length(line) - 33) AS file_name, right(line, 32) AS stored_md5sum
  FROM written WHERE readable)
SELECT bucket, bag, file_name, stored_md5sum, file_md5sum AS ledger_md5sum,
       CASE WHEN stored_md5sum IS NULL THEN 'missing_in_manifest'
            WHEN file_md5sum IS NULL THEN 'not_in_ledger' ELSE 'different' END AS status
FROM stored FULL JOIN recorded USING (bucket, bag, file_name)
WHERE stored_md5sum IS DISTINCT FROM file_md5sum
UNION ALL
SELECT bucket, bag, line, NULL, NULL, 'unreadable' FROM written WHERE NOT readable
