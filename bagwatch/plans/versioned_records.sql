-- Every ledger row of a run with the version of its run.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d)
SELECT r.bucket, r.bag, r.file_name, r.file_size, r.file_updated_date, r.file_crc32c,
       r.file_md5sum, r.fixity_date, v.version
FROM fixity_records r
JOIN runs v ON r.bucket = v.bucket AND r.bag = v.bag AND r.fixity_date = v.fixity_date
