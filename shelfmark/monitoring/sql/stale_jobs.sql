SELECT job_name, last_run_status, hours_since_last_run FROM {{job_health}} WHERE scope = 'job' AND is_stale
