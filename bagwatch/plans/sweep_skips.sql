-- Payload objects of enabled buckets still lacking an MD5 after filling from stored bytes.
WITH listing AS (
  SELECT DISTINCT o.* FROM raw_objects o JOIN fixity_buckets b ON o.bucket = b.bucket
  WHERE b.enabled AND (b.root_prefix IS NULL OR starts_with(o.name, b.root_prefix))),
payload AS (
  SELECT bucket, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag, name, size, updated,
         CASE WHEN regexp_full_match(replace(replace(md5_hash, '-', '+'), '_', '/'),
                   '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               AND length(md5_hash) > 0
              THEN lower(hex(from_base64(replace(replace(md5_hash, '-', '+'), '_', '/')))) END AS md5sum
  FROM listing)
SELECT p.bucket, p.bag, p.name, p.size, p.updated,
       (SELECT any_value(o.md5_hash) FROM raw_objects o WHERE o.bucket = p.bucket AND o.name = p.name) AS listed_md5_hash
FROM payload p
WHERE p.bag <> '' AND p.md5sum IS NULL
  AND NOT EXISTS (SELECT 1 FROM contents c WHERE c.bucket = p.bucket AND c.name = p.name)
