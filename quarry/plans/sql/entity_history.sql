-- Numbered change history of every audited entity.
WITH a AS (SELECT DISTINCT ON (audit_id) * FROM audit_log)
SELECT audit_id, entity_name, entity_id, operation_type, performed_at,
       CAST(row_number() OVER (PARTITION BY entity_name, entity_id ORDER BY performed_at, audit_id) AS INTEGER) AS version,
       row_number() OVER (PARTITION BY entity_name, entity_id ORDER BY performed_at, audit_id)
         = count(*) OVER (PARTITION BY entity_name, entity_id) AS is_latest,
       count(*) OVER (PARTITION BY entity_name, entity_id) AS changes
FROM a
