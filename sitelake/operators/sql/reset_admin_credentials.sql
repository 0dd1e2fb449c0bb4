-- Push mode without a given user: login admin (any case, smallest ID), else first administrator by login, else ID 1.
WITH c AS (
    SELECT site, ID, user_login,
           CASE WHEN lower(user_login) = 'admin' THEN 2
                WHEN coalesce(list_contains(roles, 'administrator'), false) THEN 3
                WHEN ID = 1 THEN 4 END AS p
    FROM site_users),
r AS (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY p, CASE WHEN p = 3 THEN user_login ELSE '' END, ID) AS rn
    FROM c WHERE p IS NOT NULL)
SELECT site, ID AS user_id, user_login, CASE p WHEN 2 THEN 'admin' WHEN 3 THEN 'administrator' ELSE 'id_1' END AS rule
FROM r WHERE rn = 1
