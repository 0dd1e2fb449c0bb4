-- One clean row per distinct request: UTC day, upper-cased method and the parsed cache status.
WITH r AS (SELECT DISTINCT * FROM edge_requests)
SELECT request_id, zone, ts, CAST(timezone('UTC', ts) AS DATE) AS day, upper(method) AS method, url, status, bytes,
       visitor, (SELECT CASE WHEN v IN ('HIT','MISS','DYNAMIC','BYPASS','EXPIRED','STALE','REVALIDATED') THEN v END FROM (SELECT upper(regexp_replace(substr(l, strpos(l, ':') + 1), '^\s+|\s+$', '', 'g')) AS v FROM (SELECT list_filter(string_split_regex(headers, '\r\n|\r|\n'), lambda l: contains(l, ':') AND lower(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g')) = 'cf-cache-status')[1] AS l))) AS cache_status, probe
FROM r
