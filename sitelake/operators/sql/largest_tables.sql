-- The five largest production base tables per site, ties by name.
SELECT site, table_name, bytes, rank FROM (
    SELECT site, table_name, (coalesce(data_length, 0) + coalesce(index_length, 0))::BIGINT AS bytes,
           row_number() OVER (PARTITION BY site ORDER BY (coalesce(data_length, 0) + coalesce(index_length, 0)) DESC, table_name) AS rank
    FROM site_tables WHERE env = 'production' AND table_type = 'BASE TABLE')
WHERE rank <= 5
