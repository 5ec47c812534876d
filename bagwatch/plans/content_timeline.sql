-- Unbroken stretches of runs in which a file held the same content.
WITH runs AS (
  SELECT *, row_number() OVER by_time AS version, lead(fixity_date) OVER by_time AS next_run
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL)
  WINDOW by_time AS (PARTITION BY bucket, bag ORDER BY fixity_date)),
held AS (
  SELECT DISTINCT bucket, bag, file_name, file_md5sum, version, fixity_date, next_run
  FROM fixity_records JOIN runs USING (bucket, bag, fixity_date)
  WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL),
numbered AS (
  SELECT *, version - row_number() OVER (PARTITION BY bucket, bag, file_name, file_md5sum ORDER BY version) AS stretch
  FROM held)
SELECT bucket, bag, file_name, file_md5sum, min(fixity_date) AS valid_from,
       CASE WHEN count(next_run) = count(*) THEN max(next_run) END AS valid_to, count(*) AS n_runs
FROM numbered
GROUP BY bucket, bag, file_name, file_md5sum, stretch
