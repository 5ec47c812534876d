-- Distinct bags: the shortest path above a data/ directory in each name.
SELECT DISTINCT bucket, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag
FROM raw_objects
WHERE regexp_extract(name, '(?s)^(.+?)/data/', 1) <> ''
