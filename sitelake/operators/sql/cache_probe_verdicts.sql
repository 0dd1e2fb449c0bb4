-- Per probed zone: first two page and asset probe statuses and their verdicts.
WITH probe_rows AS (
    SELECT zone, probe, ts, request_id,
           nullif(regexp_extract(upper(substr(l, strpos(l, ':') + 1)), '(HIT|MISS|DYNAMIC|BYPASS|EXPIRED|STALE|REVALIDATED)', 1), '') AS s
    FROM (SELECT DISTINCT request_id, zone, ts, headers, probe,
                 list_filter(string_split_regex(headers, '\r\n|\r|\n'), lambda l: contains(l, ':') AND lower(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g')) = 'cf-cache-status')[1] AS l
          FROM edge_requests WHERE probe IS NOT NULL)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zone, probe ORDER BY ts, request_id) AS n FROM probe_rows),
pz AS (
    SELECT zone, max(CASE WHEN probe = 'page' AND n = 1 THEN s END) AS page_s1, max(CASE WHEN probe = 'page' AND n = 2 THEN s END) AS page_s2,
           max(CASE WHEN probe = 'asset' AND n = 1 THEN s END) AS asset_s1, max(CASE WHEN probe = 'asset' AND n = 2 THEN s END) AS asset_s2,
           bool_or(probe = 'asset') AS has_asset
    FROM ranked WHERE n <= 2 GROUP BY zone),
pv AS (
    SELECT zone, page_s1, page_s2, asset_s1, asset_s2,
           CASE WHEN page_s1 = 'DYNAMIC' OR page_s2 = 'DYNAMIC' THEN 'DYNAMIC' WHEN page_s2 = 'HIT' THEN 'CACHED'
                WHEN page_s1 = 'MISS' AND page_s2 = 'MISS' THEN 'NOT CACHING' WHEN page_s1 IS NULL AND page_s2 IS NULL THEN 'UNKNOWN'
                ELSE coalesce(page_s1, '') || ' -> ' || coalesce(page_s2, '') END AS page_verdict,
           CASE WHEN NOT has_asset THEN 'untested' WHEN asset_s1 IS NULL AND asset_s2 IS NULL THEN 'UNKNOWN'
                WHEN asset_s2 = 'HIT' THEN 'WORKING' WHEN asset_s2 = 'BYPASS' THEN 'BYPASSED'
                ELSE coalesce(asset_s1, '') || ' -> ' || coalesce(asset_s2, '') END AS asset_verdict
    FROM pz),
probes AS (
    SELECT *, (page_verdict IN ('NOT CACHING', 'UNKNOWN'))
              OR (asset_verdict NOT IN ('untested', 'WORKING')) AS probe_issue FROM pv)
SELECT zone, page_s1, page_s2, page_verdict, asset_s1, asset_s2, asset_verdict, probe_issue FROM probes
