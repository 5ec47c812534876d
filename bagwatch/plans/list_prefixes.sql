-- Immediate children of the bucket root.
SELECT DISTINCT bucket, split_part(name, '/', 1) || '/' AS prefix
FROM raw_objects
WHERE strpos(name, '/') > 0
