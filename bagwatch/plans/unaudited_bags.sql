-- Bags in the listing that never appear in the ledger.
WITH names AS (SELECT DISTINCT bucket, name, updated, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag
               FROM raw_objects)
SELECT bucket, bag, count(*) AS n_objects, max(updated) AS newest_updated
FROM names
WHERE bag <> ''
  AND NOT EXISTS (SELECT 1 FROM fixity_records r WHERE r.bucket = names.bucket AND r.bag = names.bag)
GROUP BY bucket, bag
