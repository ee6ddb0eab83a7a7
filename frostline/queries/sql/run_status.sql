SELECT run_id, count(*) AS loads,
       CASE WHEN count_if(load_log.status = 'running') > 0 THEN 'running'
            WHEN count_if(load_log.status IN ('success', 'skipped')) = loads THEN 'success'
            WHEN count_if(load_log.status = 'failed') = loads THEN 'failed'
            ELSE 'partial' END AS status,
       coalesce(list_sort(list(DISTINCT source_code) FILTER (load_log.status IN ('failed', 'partial'))), [])
           AS failed_sources
FROM load_log
GROUP BY run_id
