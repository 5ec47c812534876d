-- Per payload or bag route: the bag's first run at or after the event.
WITH decoded AS (
  SELECT n.*,
         CASE WHEN json_valid(t.text) THEN t.text END AS body
  FROM notifications n,
       LATERAL (SELECT CASE WHEN regexp_full_match(n.data, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                            THEN try(decode(from_base64(n.data))) END AS text) AS t),
flagged AS (
  SELECT event_id, event_time, bucket, resource_name, event_type, data, body,
         coalesce(json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0, false) AS is_manual
  FROM decoded),
events AS (SELECT * FROM flagged WHERE is_manual OR strpos(resource_name, 'manifest-md5sum.txt') = 0),
known AS (
  SELECT DISTINCT bucket, regexp_extract(name, '(?s)^(.+?)/data/', 1) AS bag FROM raw_objects
  WHERE regexp_extract(name, '(?s)^(.+?)/data/', 1) <> ''),
parsed AS (
  SELECT event_id, event_time, bucket AS row_bucket,
         regexp_extract(resource_name, '(?s)^projects/_/buckets/([^/]+)/objects/(.+)$', 1) AS ob,
         regexp_extract(resource_name, '(?s)^projects/_/buckets/([^/]+)/objects/(.+)$', 2) AS oname
  FROM events),
typed AS (
  SELECT *, ob <> '' AND oname <> '' AS is_object,
         regexp_extract(oname, '(?s)^(.+?)/data/', 1) AS payload_bag
  FROM parsed),
payload AS (
  SELECT event_id, ob AS bucket, payload_bag AS bag, 'payload' AS route
  FROM typed WHERE is_object AND payload_bag <> ''),
nearest AS (
  SELECT p.event_id, p.ob AS bucket, arg_max(k.bag, length(k.bag)) AS bag, 'bag' AS route
  FROM typed p JOIN known k
    ON k.bucket = p.ob AND (p.oname = k.bag OR starts_with(p.oname, k.bag || '/'))
  WHERE p.is_object AND p.payload_bag = ''
  GROUP BY p.event_id, p.ob),
sweep AS (
  SELECT p.event_id, k.bucket, k.bag, 'sweep' AS route
  FROM typed p JOIN known k ON k.bucket = CASE WHEN p.is_object THEN p.ob ELSE p.row_bucket END
  WHERE NOT (p.is_object AND p.payload_bag <> '')
    AND p.event_id NOT IN (SELECT event_id FROM nearest)),
routes AS (
  SELECT * FROM payload UNION SELECT * FROM nearest UNION SELECT * FROM sweep),
times AS (SELECT DISTINCT event_id, event_time FROM notifications),
runs AS (SELECT DISTINCT bucket, bag, fixity_date FROM fixity_records
         WHERE bucket IS NOT NULL AND bag IS NOT NULL AND fixity_date IS NOT NULL),
direct AS (SELECT DISTINCT r.event_id, r.bucket, r.bag, t.event_time
           FROM routes r JOIN times t ON t.event_id = r.event_id
           WHERE r.route IN ('payload', 'bag'))
SELECT d.event_id, d.bucket, d.bag, d.event_time,
       min(u.fixity_date) AS next_fixity_date,
       CAST(floor((epoch_us(min(u.fixity_date)) - epoch_us(d.event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM direct d LEFT JOIN runs u
  ON u.bucket = d.bucket AND u.bag = d.bag AND u.fixity_date >= d.event_time
GROUP BY d.event_id, d.bucket, d.bag, d.event_time
