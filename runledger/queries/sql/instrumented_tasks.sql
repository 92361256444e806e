-- uses: build_tasks
SELECT workspace_id, job_id, job_run_id, task_run_id,
       EXISTS (SELECT 1 FROM unnest(task.dbt_task.commands) AS commands (line)
               WHERE contains(line, '--target-path') AND contains(line, '/Volumes/ops/audit/staging/')
                 AND contains(line, 'workspace_id=') AND contains(line, 'job_id=')
                 AND contains(line, 'job_run_id=') AND contains(line, 'repair_count=')
                 AND contains(line, 'task_run_id=') AND contains(line, 'execution_count=')
                 AND contains(line, '/target')) AS is_instrumented
FROM build_tasks
