-- Files and bytes under every directory of current file names.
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
dirs AS (
  SELECT bucket, file_name, file_size,
         array_to_string(string_split(file_name, '/')[1:i], '/') || '/' AS directory
  FROM cm, LATERAL (SELECT unnest(generate_series(1, len(string_split(file_name, '/')) - 1)) AS i))
SELECT bucket, directory, CAST(length(directory) - length(replace(directory, '/', '')) AS BIGINT) AS depth,
       count(DISTINCT file_name) AS n_files, sum(file_size) AS total_bytes
FROM dirs GROUP BY bucket, directory
