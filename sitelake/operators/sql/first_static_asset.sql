-- Per zone with a home page: the first stylesheet, else script or image, URL made absolute.
WITH assets AS (
    SELECT zone_id, name,
           CASE WHEN x IS NULL THEN NULL WHEN starts_with(x, 'http') THEN x WHEN starts_with(x, '//') THEN 'https:' || x
                WHEN starts_with(x, '/') THEN 'https://' || name || x ELSE 'https://' || name || '/' || x END AS asset_url
    FROM (SELECT zone_id, name, coalesce(nullif(regexp_extract(home_html, 'href="([^"\n]+\.css[^"\n]*)"', 1), ''),
                                         nullif(regexp_extract(home_html, 'src="([^"\n]+\.(js|png|jpg|jpeg|webp)[^"\n]*)"', 1), '')) AS x
          FROM zone_configs WHERE home_html IS NOT NULL))
SELECT zone_id, name, asset_url FROM assets
