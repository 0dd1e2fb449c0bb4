-- Each site's zone by its home domain (lower-cased, one leading www. removed): exact name, else first containing zone.
WITH homes AS (
    SELECT site, max(option_value) AS home FROM site_options WHERE option_name = 'home' GROUP BY site),
dom AS (
    SELECT site, home,
           CASE WHEN regexp_matches(home, '^[A-Za-z][A-Za-z0-9+.-]*://[A-Za-z0-9._~-]+(:[0-9]*)?([/?#]|$)')
                     AND NOT contains(home, ' ')
                THEN regexp_extract(home, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1) END AS host
    FROM homes),
d AS (SELECT site, host, regexp_replace(lower(host), '^www\.', '') AS domain FROM dom),
resolved AS (
    SELECT d.site, d.domain, d.host,
           coalesce((SELECT zone_id FROM zone_configs z WHERE z.name = d.domain ORDER BY position, zone_id LIMIT 1),
                    (SELECT zone_id FROM zone_configs z WHERE contains(z.name, d.domain) ORDER BY position, zone_id LIMIT 1)) AS zone_id,
           CASE WHEN EXISTS (SELECT 1 FROM zone_configs z WHERE z.name = d.domain) THEN 'exact'
                WHEN EXISTS (SELECT 1 FROM zone_configs z WHERE contains(z.name, d.domain)) THEN 'partial' END AS match
    FROM d)
SELECT r.site, r.domain, r.zone_id, z.name AS zone_name, CASE WHEN r.zone_id IS NOT NULL THEN r.match END AS match
FROM resolved r LEFT JOIN zone_configs z ON z.zone_id = r.zone_id
