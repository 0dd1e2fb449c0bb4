-- Non-baseline trials of sites whose baseline is not clean, skip-listed plugins left out, with verdicts.
WITH t AS (SELECT *, len(list_filter(coalesce(log_lines, []::VARCHAR[]), lambda x: contains(x, 'Fatal error'))) AS fatal FROM plugin_trials),
clean AS (SELECT DISTINCT site FROM t WHERE trial = 0 AND reachable AND fatal = 0)
SELECT site, trial, plugin, fatal::BIGINT AS fatal_lines,
       CASE WHEN deactivated = false THEN 'deactivate_failed' WHEN reachable = false THEN 'unreachable'
            WHEN fatal > 0 THEN 'still_failing' ELSE 'culprit' END AS verdict
FROM t
WHERE trial <> 0 AND site NOT IN (SELECT site FROM clean)
  AND (plugin IS NULL OR plugin NOT IN ('wordfence', 'akismet', 'updraftplus'))
