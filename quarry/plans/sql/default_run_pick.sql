-- Per tenant: newest run with raw rows, else the newest run.
WITH f AS (
  SELECT ir.tenant_id, ir.run_id, ir.created_at,
         EXISTS (SELECT 1 FROM raw_records rr WHERE rr.run_id = ir.run_id) AS has_rows
  FROM ingestion_runs ir)
SELECT tenant_id, arg_max(run_id, (has_rows, created_at, run_id)) AS run_id,
       bool_or(has_rows) AS has_rows
FROM f GROUP BY tenant_id
