-- Fatal lines of all trials grouped per site by signature (stamp removed, digit runs as N).
WITH l AS (SELECT site, trial, unnest(log_lines) AS line FROM plugin_trials WHERE log_lines IS NOT NULL),
s AS (
    SELECT site, trial, regexp_replace(regexp_replace(line, '^\[[^\]]*\]\s*', ''), '[0-9]+', 'N', 'g') AS signature
    FROM l WHERE contains(line, 'Fatal error'))
SELECT site, signature, count(*)::BIGINT AS occurrences, count(DISTINCT trial)::BIGINT AS trials,
       min(trial) AS first_trial
FROM s GROUP BY site, signature
