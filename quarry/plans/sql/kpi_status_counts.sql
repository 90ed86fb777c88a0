-- Rows per (subject, tenant, status) for the status dashboards.
SELECT 'runs' AS subject, tenant_id, state AS status, count(*) AS n_rows FROM ingestion_runs GROUP BY ALL
UNION ALL SELECT 'staging', tenant_id, state, count(*) FROM staging_entities GROUP BY ALL
UNION ALL SELECT 'mapping_errors', tenant_id, status, count(*) FROM mapping_errors GROUP BY ALL
UNION ALL SELECT 'sources', tenant_id, status, count(*) FROM source_systems GROUP BY ALL
UNION ALL SELECT 'canonical_fields', tenant_id, status, count(*) FROM canonical_fields GROUP BY ALL
UNION ALL SELECT 'field_mappings', tenant_id, status, count(*) FROM field_mappings GROUP BY ALL
UNION ALL SELECT 'transformation_rules', tenant_id, status, count(*) FROM transformation_rules GROUP BY ALL
UNION ALL SELECT 'standardization_rules', tenant_id, status, count(*) FROM standardization_rules GROUP BY ALL
UNION ALL SELECT 'tenants', tenant_id, status, count(*) FROM tenants GROUP BY ALL
