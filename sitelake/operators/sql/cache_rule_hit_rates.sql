-- Per zone and deciding rule over distinct non-probe requests: requests, with a cache status, hits, ratio.
WITH r AS (SELECT DISTINCT request_id, zone, url, cookie, headers FROM edge_requests WHERE probe IS NULL),
p AS (SELECT *, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[A-Za-z0-9._~-]+(:[0-9]*)?([/?#]|$)') AND NOT contains(url, ' ') AND NOT regexp_matches(url, '%($|[^0-9A-Fa-f]|.([^0-9A-Fa-f]|$))') THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) END AS path FROM r),
e AS (SELECT *, CASE WHEN contains(regexp_extract(path, '[^/]*$', 0), '.') THEN lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '[^.]*$', 0)) END AS ext FROM p),
m AS (SELECT *, list_filter([
    CASE WHEN coalesce(contains(path, '/wp-content/uploads/') OR contains(path, '/wp-content/themes/') OR contains(path, '/wp-includes/'), false) THEN 1 END,
    CASE WHEN coalesce(contains(path, '/cart') OR contains(path, '/checkout') OR contains(path, '/my-account'), false)
          OR coalesce(contains(cookie, 'woocommerce_cart_hash') OR contains(cookie, 'woocommerce_items_in_cart'), false) THEN 2 END,
    CASE WHEN coalesce(ext IN ('css', 'js', 'woff2', 'woff', 'ttf'), false) THEN 3 END,
    CASE WHEN coalesce(ext IN ('jpg', 'jpeg', 'png', 'gif', 'webp', 'avif', 'svg', 'ico'), false) THEN 4 END],
    lambda x: x IS NOT NULL) AS matched_rules FROM e),
c AS (SELECT *, list_max(matched_rules) AS rule FROM m),
s AS (SELECT zone, rule, (SELECT CASE WHEN v IN ('HIT','MISS','DYNAMIC','BYPASS','EXPIRED','STALE','REVALIDATED') THEN v END FROM (SELECT upper(regexp_replace(substr(l, strpos(l, ':') + 1), '^\s+|\s+$', '', 'g')) AS v FROM (SELECT list_filter(string_split_regex(headers, '\r\n|\r|\n'), lambda l: contains(l, ':') AND lower(regexp_replace(split_part(l, ':', 1), '^\s+|\s+$', '', 'g')) = 'cf-cache-status')[1] AS l))) AS st FROM c)
SELECT zone, rule::INTEGER AS rule, count(*)::BIGINT AS requests, count(st)::BIGINT AS with_status,
       count(*) FILTER (WHERE st = 'HIT')::BIGINT AS hits,
       CASE WHEN count(st) > 0 THEN (count(*) FILTER (WHERE st = 'HIT'))::DOUBLE / count(st) END AS hit_ratio
FROM s GROUP BY zone, rule
