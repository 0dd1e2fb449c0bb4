-- Distinct requests and their bytes per zone, UTC hour and cache status (no request is 72 hours late).
WITH r AS (SELECT DISTINCT request_id, zone, ts, bytes, headers FROM edge_requests)
SELECT zone, date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS window_start, (SELECT CASE WHEN v IN ('HIT','MISS','DYNAMIC','BYPASS','EXPIRED','STALE','REVALIDATED') THEN v END FROM (SELECT upper(regexp_replace(substr(l, strpos(l, ':') + 1), '^\s+|\s+$', '', 'g')) AS v FROM (SELECT list_filter(string_split_regex(headers, '\r\n|\r|\n'), lambda l: contains(l, ':') AND lower(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g')) = 'cf-cache-status')[1] AS l))) AS cache_status,
       count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
FROM r GROUP BY ALL
