-- State of every file of the manifest at the start of July 2025 that a file tree can hold.
WITH latest AS (
  SELECT bucket, bag, max(fixity_date) AS fixity_date FROM fixity_records
  WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  GROUP BY bucket, bag),
files AS (
  SELECT bucket, file_name, min(file_md5sum) AS least, max(file_md5sum) AS most
  FROM fixity_records JOIN latest USING (bucket, bag, fixity_date)
  WHERE file_name IS NOT NULL AND file_md5sum IS NOT NULL
  GROUP BY bucket, file_name),
sound AS (
  SELECT * FROM files
  WHERE len(list_filter(string_split(file_name, '/'), lambda s: s IN ('', '.', '..') OR strlen(s) > 255)) = 0 AND NOT contains(file_name, chr(0))),
folders AS (
  SELECT DISTINCT bucket, array_to_string(parts[1:n], '/') AS folder
  FROM (SELECT bucket, string_split(file_name, '/') AS parts, unnest(range(1, len(string_split(file_name, '/')))) AS n FROM sound)),
stored AS (SELECT md5(content) AS md5sum, min(octet_length(content)) AS n_bytes FROM contents GROUP BY 1)
SELECT f.bucket, f.file_name,
       CASE WHEN least <> most THEN 'ambiguous' WHEN s.md5sum IS NULL THEN 'no_copy' ELSE 'restored' END AS state,
       CASE WHEN least = most THEN least END AS file_md5sum, s.n_bytes
FROM sound f LEFT JOIN stored s ON least = most AND s.md5sum = least
WHERE NOT EXISTS (SELECT 1 FROM folders d WHERE d.bucket = f.bucket AND d.folder = f.file_name)
