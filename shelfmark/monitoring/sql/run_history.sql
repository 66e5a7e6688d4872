SELECT job_name, row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, run_id)::INT AS run_rank,
       run_id, started_at, status, epoch(completed_at - started_at) AS duration_seconds,
       coalesce(len(steps_completed), 0)::INT AS steps_completed, coalesce(len(steps_failed), 0)::INT AS steps_failed,
       coalesce(list_sum(list_transform(rows_processed, lambda entry: entry.row_count)), 0)::BIGINT AS rows_processed_total,
       max(duration_seconds) OVER (PARTITION BY job_name) AS longest_seconds
FROM run_logs QUALIFY run_rank <= 10
