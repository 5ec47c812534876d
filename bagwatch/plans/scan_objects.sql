-- Distinct listing rows of enabled buckets below their root prefix, digests in hex.
WITH listing AS (
  SELECT DISTINCT o.* FROM raw_objects o JOIN fixity_buckets b ON o.bucket = b.bucket
  WHERE b.enabled AND (b.root_prefix IS NULL OR starts_with(o.name, b.root_prefix)))
SELECT bucket, name, id, size, updated,
       CASE WHEN regexp_full_match(replace(replace(crc32c, '-', '+'), '_', '/'),
                 '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
             AND length(crc32c) > 0
            THEN lower(hex(from_base64(replace(replace(crc32c, '-', '+'), '_', '/')))) END AS crc32c,
       CASE WHEN regexp_full_match(replace(replace(md5_hash, '-', '+'), '_', '/'),
                 '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
             AND length(md5_hash) > 0
            THEN lower(hex(from_base64(replace(replace(md5_hash, '-', '+'), '_', '/')))) END AS md5sum
FROM listing
