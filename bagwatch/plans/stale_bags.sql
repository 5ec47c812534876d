-- Bags whose last run is more than 35 days before 2026-06-24 UTC.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d)
SELECT bucket, bag, max(fixity_date) AS last_fixity_date,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-06-24 00:00:00+00') - epoch_us(max(fixity_date))) / 86400000000) AS BIGINT) AS age_days
FROM runs GROUP BY bucket, bag
HAVING max(fixity_date) < TIMESTAMPTZ '2026-06-24 00:00:00+00' - INTERVAL 35 DAY
