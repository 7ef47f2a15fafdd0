WITH steps AS (
    SELECT DISTINCT layer, procedure_name, started_at, run_id, row_count
    FROM etl_run_log
    WHERE status = 'succeeded' AND row_count IS NOT NULL
)
SELECT *,
       lag(row_count) OVER (PARTITION BY layer, procedure_name
                            ORDER BY started_at, run_id, row_count)
           AS previous_row_count,
       (row_count::HUGEINT - previous_row_count) / nullif(previous_row_count, 0) AS relative_change
FROM steps
