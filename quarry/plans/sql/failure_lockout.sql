-- Streaks of at least five consecutive FAILED runs per source.
WITH closed AS (
  SELECT source_system_id, run_id, created_at, state,
         sum(CASE WHEN state = 'FAILED' THEN 0 ELSE 1 END)
           OVER (PARTITION BY source_system_id ORDER BY created_at, run_id) AS island
  FROM ingestion_runs WHERE state NOT IN ('CREATED', 'RUNNING')),
f AS (
  SELECT *, row_number() OVER (PARTITION BY source_system_id, island ORDER BY created_at, run_id) AS pos
  FROM closed WHERE state = 'FAILED')
SELECT source_system_id, arg_min(run_id, (created_at, run_id)) AS first_run_id,
       min(created_at) AS first_failed_at, max(CASE WHEN pos = 5 THEN created_at END) AS locked_at,
       count(*) AS streak_length
FROM f GROUP BY source_system_id, island HAVING count(*) >= 5
