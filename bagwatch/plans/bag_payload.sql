-- Distinct listing rows under <bag>/data/, with their bag and hex digests.
WITH listing AS (SELECT DISTINCT * FROM raw_objects),
hexed AS (
  SELECT bucket, name, id, size, updated,
         CASE WHEN regexp_full_match(replace(replace(crc32c, '-', '+'), '_', '/'),
                   '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               AND length(crc32c) > 0
              THEN lower(hex(from_base64(replace(replace(crc32c, '-', '+'), '_', '/')))) END AS crc32c,
         CASE WHEN regexp_full_match(replace(replace(md5_hash, '-', '+'), '_', '/'),
                   '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               AND length(md5_hash) > 0
              THEN lower(hex(from_base64(replace(replace(md5_hash, '-', '+'), '_', '/')))) END AS md5sum
  FROM listing)
SELECT bucket, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag, name, id, size, updated, crc32c, md5sum
FROM hexed
WHERE regexp_extract(name, '(?s)^(.+?)/data/', 1) <> ''
