-- One run per bag from its stored manifest, dated by the manifest object.
WITH objects AS (
  SELECT DISTINCT bucket, name, size, updated,
         lower(hex(from_base64(translate(crc32c, '-_', '+/')))) AS crc32c,
         CASE WHEN regexp_full_match(translate(md5_hash, '-_', '+/'), '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') AND md5_hash <> ''
              THEN lower(hex(from_base64(translate(md5_hash, '-_', '+/')))) END AS md5sum
  FROM raw_objects),
lines AS (
  SELECT DISTINCT bucket, bag, left(line, length(line) - 33) AS file_name, right(line, 32) AS file_md5sum
  FROM manifest_files WHERE regexp_matches(line, '(?s).\t[0-9a-f]{32}$')),
dated AS (SELECT DISTINCT bucket, name, updated FROM objects)
SELECT l.bucket, l.bag, l.file_name, o.size AS file_size, o.updated AS file_updated_date, o.crc32c AS file_crc32c,
       l.file_md5sum, d.updated AS fixity_date
FROM lines l
JOIN dated d ON d.bucket = l.bucket AND d.name = l.bag || '/manifest-md5sum.txt'
LEFT JOIN objects o ON o.bucket = l.bucket AND o.name = l.file_name AND o.md5sum = l.file_md5sum
