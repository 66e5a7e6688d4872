WITH scopes(scope, job_name) AS (
    SELECT 'job', job_name FROM run_logs UNION SELECT 'job', unnest(['daily', 'weekly', 'bronze']) UNION SELECT 'all', 'all'
), figures AS (
    SELECT scope, scopes.job_name, count(run_id) AS total_runs,
           coalesce(first(status ORDER BY started_at DESC, run_id), 'unknown') AS last_run_status,
           epoch(TIMESTAMP '2024-09-01' - max(started_at)) AS age,
           sum(epoch(completed_at - started_at)) AS seconds, count(completed_at) AS finished,
           count(*) FILTER (started_at >= TIMESTAMP '2024-08-25') AS recent,
           count(*) FILTER (started_at >= TIMESTAMP '2024-08-25' AND status = 'completed') AS succeeded
    FROM scopes LEFT JOIN run_logs ON scope = 'all' OR run_logs.job_name = scopes.job_name
    GROUP BY scope, scopes.job_name
)
SELECT scope, job_name, total_runs, last_run_status,
       (round(age / 36)::BIGINT * 0.01)::DECIMAL(18, 2) AS hours_since_last_run,
       (round(100 * seconds / (60 * finished))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_latency_minutes,
       (round(10000 * succeeded / nullif(recent, 0))::BIGINT * 0.0001)::DECIMAL(5, 4) AS success_rate_7d,
       coalesce(age > 26 * 3600, true) AS is_stale
FROM figures
