-- Uploader and last deletion of every uploaded file from the audit trail.
WITH a AS (SELECT DISTINCT ON (audit_id) * FROM audit_log WHERE entity_name = 'file_uploads'),
     e AS (SELECT entity_id AS file_id, operation_type, performed_at, audit_id,
                  CASE WHEN performed_by IS NULL OR regexp_full_match(performed_by, '\s*') THEN 'system' ELSE performed_by END AS actor
           FROM a),
     up AS (SELECT file_id, arg_min(actor, (performed_at, audit_id)) AS uploaded_by,
                   min(performed_at) AS up_at
            FROM e WHERE operation_type IN ('UPLOAD', 'INSERT') GROUP BY file_id),
     del AS (SELECT file_id, arg_max(actor, (performed_at, audit_id)) AS deleted_by,
                    max(performed_at) AS deleted_at
             FROM e WHERE operation_type = 'DELETE' GROUP BY file_id)
SELECT f.file_id, up.uploaded_by, coalesce(up.up_at, f.uploaded_at) AS uploaded_at,
       del.file_id IS NOT NULL AS is_deleted, del.deleted_by, del.deleted_at
FROM file_uploads f LEFT JOIN up ON up.file_id = f.file_id LEFT JOIN del ON del.file_id = f.file_id
