SELECT job_name, run_id, place::INT AS step_no, entry.step, entry.row_count
FROM run_logs, unnest(rows_processed) WITH ORDINALITY steps(entry, place)
WHERE run_id IN (SELECT run_id FROM {{run_history}} WHERE run_rank = 1)
