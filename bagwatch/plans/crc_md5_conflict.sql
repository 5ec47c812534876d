-- MD5 values seen with two or more CRC-32C values.
SELECT file_md5sum, count(DISTINCT file_crc32c) AS n_crc32c,
       count(DISTINCT CASE WHEN bucket IS NOT NULL AND bag IS NOT NULL AND file_name IS NOT NULL
                           THEN (bucket, bag, file_name) END) AS n_files
FROM fixity_records
WHERE file_md5sum IS NOT NULL AND file_crc32c IS NOT NULL
GROUP BY file_md5sum HAVING count(DISTINCT file_crc32c) >= 2
