-- Each bag's runs numbered from 1 in time order.
SELECT bucket, bag, fixity_date,
       CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
      WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS runs
