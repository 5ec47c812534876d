-- Bags lacking <bag>/manifest-md5sum.txt, with their distinct payload objects.
WITH names AS (SELECT DISTINCT bucket, name, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag
               FROM raw_objects),
bags AS (SELECT DISTINCT bucket, bag FROM names WHERE bag <> '')
SELECT b.bucket, b.bag,
       (SELECT count(*) FROM names n WHERE n.bucket = b.bucket AND n.bag = b.bag) AS n_objects
FROM bags b
WHERE NOT EXISTS (SELECT 1 FROM raw_objects o
                  WHERE o.bucket = b.bucket AND o.name = b.bag || '/manifest-md5sum.txt')
