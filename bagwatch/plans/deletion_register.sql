-- Files once held, absent now: last seen, first recorded absence, last MD5s.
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
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL),
held AS (
  SELECT bucket, bag, file_name, max(fixity_date) AS last_seen FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND file_name IS NOT NULL AND fixity_date IS NOT NULL
    AND file_md5sum IS NOT NULL
  GROUP BY ALL),
gone AS (
  SELECT * FROM held h WHERE NOT EXISTS (
    SELECT 1 FROM cm WHERE cm.bucket = h.bucket AND cm.bag = h.bag AND cm.file_name = h.file_name))
SELECT DISTINCT g.bucket, g.bag, g.file_name, g.last_seen,
       (SELECT min(v.fixity_date) FROM runs v WHERE v.bucket = g.bucket AND v.bag = g.bag
          AND v.fixity_date > g.last_seen) AS deleted_at,
       r.file_md5sum AS last_md5sum
FROM gone g JOIN fixity_records r
  ON r.bucket = g.bucket AND r.bag = g.bag AND r.file_name = g.file_name AND r.fixity_date = g.last_seen
WHERE r.file_md5sum IS NOT NULL
