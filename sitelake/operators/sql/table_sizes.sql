-- Base tables: size in MB (half up), rows and engine with defaults, site total and size rank per site and env.
SELECT site, env, table_name, round((coalesce(data_length, 0) + coalesce(index_length, 0)) / 1048576.0, 2)::DECIMAL(18,2) AS size_mb, coalesce(table_rows, 0)::BIGINT AS table_rows,
       coalesce(engine, 'Unknown') AS engine,
       sum(round((coalesce(data_length, 0) + coalesce(index_length, 0)) / 1048576.0, 2)::DECIMAL(18,2)) OVER (PARTITION BY site, env)::DECIMAL(18,2) AS site_total_mb,
       row_number() OVER (PARTITION BY site, env ORDER BY (coalesce(data_length, 0) + coalesce(index_length, 0)) DESC, table_name) AS size_rank
FROM site_tables WHERE table_type = 'BASE TABLE'
