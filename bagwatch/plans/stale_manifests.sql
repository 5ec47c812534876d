-- Bags whose manifest object is older than their newest payload object.
WITH names AS (SELECT DISTINCT bucket, name, updated, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag
               FROM raw_objects),
newest AS (SELECT bucket, bag, max(updated) AS newest_payload_updated FROM names
           WHERE bag <> '' GROUP BY bucket, bag)
SELECT DISTINCT n.bucket, n.bag, m.updated AS manifest_updated, n.newest_payload_updated
FROM newest n JOIN raw_objects m
  ON m.bucket = n.bucket AND m.name = n.bag || '/manifest-md5sum.txt'
WHERE m.updated < n.newest_payload_updated
