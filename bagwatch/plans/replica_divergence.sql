-- Mirror bucket against main bucket for bags in both.
WITH latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL
  GROUP BY bucket, bag),
cm AS (
  SELECT DISTINCT r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date,
         r.fixity_date, r.file_md5sum
  FROM fixity_records r
  JOIN latest l ON r.bucket = l.bucket AND r.bag = l.bag AND r.fixity_date = l.fixity_date
  WHERE r.file_name IS NOT NULL AND r.file_md5sum IS NOT NULL),
p AS (SELECT DISTINCT bag, file_name, file_md5sum FROM cm WHERE bucket = 'rb-archive-main'),
r AS (SELECT DISTINCT bag, file_name, file_md5sum FROM cm WHERE bucket = 'rb-archive-mirror'),
both_bags AS (SELECT bag FROM p INTERSECT SELECT bag FROM r),
pairs AS (
  SELECT coalesce(p.bag, r.bag) AS bag, coalesce(p.file_name, r.file_name) AS file_name,
         p.file_md5sum AS primary_md5sum, r.file_md5sum AS replica_md5sum
  FROM (SELECT * FROM p WHERE bag IN (SELECT bag FROM both_bags)) p
  FULL OUTER JOIN (SELECT * FROM r WHERE bag IN (SELECT bag FROM both_bags)) r
    ON p.bag = r.bag AND p.file_name = r.file_name)
SELECT bag, file_name, primary_md5sum, replica_md5sum,
       CASE WHEN replica_md5sum IS NULL THEN 'missing_in_replica'
            WHEN primary_md5sum IS NULL THEN 'extra_in_replica'
            ELSE 'different' END AS status
FROM pairs WHERE primary_md5sum IS DISTINCT FROM replica_md5sum
