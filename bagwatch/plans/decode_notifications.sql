-- Notifications with the decoded JSON body and the manual-run flag.
WITH decoded AS (
  SELECT n.*,
         CASE WHEN json_valid(t.text) THEN t.text END AS body
  FROM notifications n,
       LATERAL (SELECT CASE WHEN regexp_full_match(n.data, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                            THEN try(decode(from_base64(n.data))) END AS text) AS t),
flagged AS (
  SELECT event_id, event_time, bucket, resource_name, event_type, data, body,
         coalesce(json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0, false) AS is_manual
  FROM decoded)
SELECT * FROM flagged
