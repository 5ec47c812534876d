-- Per run: distinct files with a name and an MD5, and the bytes of those distinct rows.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
held AS (
  SELECT DISTINCT bucket, bag, file_name, file_size, file_updated_date, fixity_date, file_md5sum
  FROM fixity_records WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL)
SELECT v.bucket, v.bag, v.fixity_date, v.version,
       count(DISTINCT h.file_name) AS n_files, coalesce(sum(h.file_size), 0) AS total_bytes
FROM runs v LEFT JOIN held h ON h.bucket = v.bucket AND h.bag = v.bag AND h.fixity_date = v.fixity_date
GROUP BY v.bucket, v.bag, v.fixity_date, v.version
