-- Per bag: tag files present and counts of payload, tag and other objects under it.
WITH names AS (SELECT DISTINCT bucket, name, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS own_bag
               FROM raw_objects),
bags AS (SELECT DISTINCT bucket, own_bag AS bag FROM names WHERE own_bag <> ''),
under AS (
  SELECT b.bucket, b.bag, n.name, n.own_bag, substr(n.name, length(b.bag) + 2) AS rest
  FROM bags b JOIN names n ON n.bucket = b.bucket AND starts_with(n.name, b.bag || '/'))
SELECT b.bucket, b.bag,
       coalesce(bool_or(u.name = b.bag || '/bagit.txt'), false) AS has_bagit,
       coalesce(bool_or(u.name = b.bag || '/manifest-md5sum.txt'), false) AS has_manifest,
       count(u.name) FILTER (WHERE u.own_bag = b.bag) AS n_payload,
       count(u.name) FILTER (WHERE strpos(u.rest, '/') = 0) AS n_tag,
       count(u.name) FILTER (WHERE strpos(u.rest, '/') > 0 AND u.own_bag IS DISTINCT FROM b.bag) AS n_other
FROM bags b LEFT JOIN under u ON u.bucket = b.bucket AND u.bag = b.bag
GROUP BY b.bucket, b.bag
