-- Files one run recorded with two or more distinct MD5s.
SELECT bucket, bag, file_name, fixity_date, count(DISTINCT file_md5sum) AS n_md5
FROM fixity_records
WHERE bucket IS NOT NULL AND bag IS NOT NULL AND file_name IS NOT NULL AND fixity_date IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT file_md5sum) >= 2
