SELECT run_id, count(*) AS step_count, min(started_at) AS started_at, max(ended_at) AS ended_at,
       date_sub('second', min(started_at), max(ended_at)) AS elapsed_seconds,
       coalesce(sum(row_count) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_loaded,
       CASE WHEN bool_or(status = 'failed') THEN 'failed'
            WHEN bool_and(status = 'succeeded') THEN 'succeeded'
            ELSE 'unfinished' END AS outcome,
       first(procedure_name ORDER BY started_at, procedure_name) FILTER (status <> 'succeeded')
           AS stopped_at_step
FROM (SELECT DISTINCT * FROM etl_run_log)
GROUP BY run_id
