-- Monthly 08:00 UTC sweeps with no run within a day, while the bag was audited.
WITH runs AS (
  SELECT bucket, bag, fixity_date,
         CAST(row_number() OVER (PARTITION BY bucket, bag ORDER BY fixity_date) AS BIGINT) AS version
  FROM (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
        WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL) AS d),
span AS (SELECT bucket, bag, min(fixity_date) AS first, max(fixity_date) AS last FROM runs GROUP BY ALL),
schedule AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 08:00:00+00',
                                           TIMESTAMPTZ '2026-06-01 08:00:00+00', INTERVAL 1 MONTH)) AS s)
SELECT b.bucket, b.bag, s.s AS scheduled_time
FROM span b JOIN schedule s ON b.first <= s.s AND s.s <= b.last
WHERE NOT EXISTS (SELECT 1 FROM runs v WHERE v.bucket = b.bucket AND v.bag = b.bag
                  AND v.fixity_date >= s.s AND v.fixity_date < s.s + INTERVAL 1 DAY)
