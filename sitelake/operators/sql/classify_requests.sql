-- The four cache rules per distinct request: matched rules ascending, the last match decides.
WITH r AS (SELECT DISTINCT request_id, url, cookie FROM edge_requests),
p AS (SELECT *, CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://[A-Za-z0-9._~-]+(:[0-9]*)?([/?#]|$)') AND NOT contains(url, ' ') AND NOT regexp_matches(url, '%($|[^0-9A-Fa-f]|.([^0-9A-Fa-f]|$))') THEN regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) END AS path FROM r),
e AS (SELECT *, CASE WHEN contains(regexp_extract(path, '[^/]*$', 0), '.') THEN lower(regexp_extract(regexp_extract(path, '[^/]*$', 0), '[^.]*$', 0)) END AS ext FROM p),
m AS (SELECT *, list_filter([
    CASE WHEN coalesce(contains(path, '/wp-content/uploads/') OR contains(path, '/wp-content/themes/') OR contains(path, '/wp-includes/'), false) THEN 1 END,
    CASE WHEN coalesce(contains(path, '/cart') OR contains(path, '/checkout') OR contains(path, '/my-account'), false)
          OR coalesce(contains(cookie, 'woocommerce_cart_hash') OR contains(cookie, 'woocommerce_items_in_cart'), false) THEN 2 END,
    CASE WHEN coalesce(ext IN ('css', 'js', 'woff2', 'woff', 'ttf'), false) THEN 3 END,
    CASE WHEN coalesce(ext IN ('jpg', 'jpeg', 'png', 'gif', 'webp', 'avif', 'svg', 'ico'), false) THEN 4 END],
    lambda x: x IS NOT NULL) AS matched_rules FROM e),
c AS (SELECT *, list_max(matched_rules) AS rule FROM m)
SELECT request_id, matched_rules::INTEGER[] AS matched_rules, rule::INTEGER AS rule,
       CASE rule WHEN 1 THEN true WHEN 2 THEN false WHEN 3 THEN true WHEN 4 THEN true END AS cache,
       CASE WHEN rule IN (1, 3, 4) THEN 2592000 END::INTEGER AS edge_ttl,
       CASE rule WHEN 1 THEN 604800 WHEN 3 THEN 604800 WHEN 4 THEN 2592000 END::INTEGER AS browser_ttl
FROM c
