-- Audit events per tenant in insert / update / delete buckets (one row per audit_id).
WITH a AS (SELECT DISTINCT ON (audit_id) * FROM audit_log)
SELECT tenant_id,
       count(*) FILTER (WHERE operation_type IN ('INSERT', 'UPLOAD')) AS inserts,
       count(*) FILTER (WHERE operation_type IN ('UPDATE', 'PROCESS_RAW', 'PROCESS_ERROR')) AS updates,
       count(*) FILTER (WHERE operation_type IN ('DELETE', 'MERGE', 'CANCEL')) AS deletes,
       count(*) AS total
FROM a GROUP BY tenant_id
