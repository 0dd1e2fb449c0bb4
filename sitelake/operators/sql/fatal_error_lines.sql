-- First fatal lines per trial: three for trial 0, two otherwise, numbered by position in the log.
WITH l AS (
    SELECT site, trial, unnest(generate_series(1, len(log_lines))) AS line_no, unnest(log_lines) AS line
    FROM plugin_trials WHERE log_lines IS NOT NULL AND len(log_lines) > 0),
f AS (
    SELECT *, row_number() OVER (PARTITION BY site, trial ORDER BY line_no) AS rn
    FROM l WHERE contains(line, 'Fatal error'))
SELECT site, trial, line_no::BIGINT AS line_no, line FROM f WHERE rn <= CASE WHEN trial = 0 THEN 3 ELSE 2 END
