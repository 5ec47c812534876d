-- Per bag the name<TAB>md5<LF> lines of its distinct payload objects in byte
-- order of the name; null when an object lacks a decodable MD5.
WITH listing AS (SELECT DISTINCT bucket, name, md5_hash FROM raw_objects),
hexed AS (
  SELECT bucket, name, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag,
         CASE WHEN regexp_full_match(replace(replace(md5_hash, '-', '+'), '_', '/'),
                   '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
               AND length(md5_hash) > 0
              THEN lower(hex(from_base64(replace(replace(md5_hash, '-', '+'), '_', '/')))) END AS md5sum
  FROM listing)
SELECT bucket, bag, bag || '/manifest-md5sum.txt' AS manifest_path,
       CASE WHEN count(*) FILTER (WHERE md5sum IS NULL) = 0
            THEN string_agg(name || chr(9) || md5sum || chr(10), '' ORDER BY name COLLATE "C") END AS manifest
FROM hexed WHERE bag <> ''
GROUP BY bucket, bag
