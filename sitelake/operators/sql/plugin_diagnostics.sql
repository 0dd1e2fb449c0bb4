-- Per site with trials: baseline state, sorted culprits, trials analysed and the baseline's first three fatal lines.
WITH t AS (SELECT *, len(list_filter(coalesce(log_lines, []::VARCHAR[]), lambda x: contains(x, 'Fatal error'))) AS fatal FROM plugin_trials),
clean AS (SELECT DISTINCT site FROM t WHERE trial = 0 AND reachable AND fatal = 0),
v AS (
    SELECT site, plugin,
           CASE WHEN deactivated = false THEN 'deactivate_failed' WHEN reachable = false THEN 'unreachable'
                WHEN fatal > 0 THEN 'still_failing' ELSE 'culprit' END AS verdict
    FROM t WHERE trial <> 0 AND site NOT IN (SELECT site FROM clean)
      AND (plugin IS NULL OR plugin NOT IN ('wordfence', 'akismet', 'updraftplus'))),
b AS (SELECT site, reachable, fatal, list_filter(coalesce(log_lines, []::VARCHAR[]), lambda x: contains(x, 'Fatal error'))[1:3] AS lines
      FROM t WHERE trial = 0)
SELECT s.site,
       CASE WHEN b.site IS NULL THEN 'missing' WHEN NOT b.reachable THEN 'unreachable' WHEN b.fatal > 0 THEN 'fatal'
            ELSE 'clean' END AS baseline_state,
       coalesce((SELECT list_sort(list_distinct(list(plugin))) FROM v WHERE v.site = s.site AND verdict = 'culprit'
                 AND plugin IS NOT NULL), []::VARCHAR[]) AS culprits,
       (SELECT count(*) FROM v WHERE v.site = s.site)::BIGINT AS trials_run,
       coalesce(b.lines, []::VARCHAR[]) AS baseline_fatal
FROM (SELECT DISTINCT site FROM plugin_trials) s LEFT JOIN b ON b.site = s.site
