-- Raw and staging row counts per run with the reconciliation note.
WITH r AS (SELECT run_id, count(*) AS n FROM raw_records GROUP BY run_id),
     s AS (SELECT run_id, count(*) AS n FROM staging_entities GROUP BY run_id),
     j AS (
       SELECT ir.run_id, t.tenant_name, ss.source_name, ir.state,
              coalesce(r.n, 0) AS raw_count, coalesce(s.n, 0) AS staging_count
       FROM ingestion_runs ir
       LEFT JOIN r ON r.run_id = ir.run_id
       LEFT JOIN s ON s.run_id = ir.run_id
       LEFT JOIN source_systems ss ON ss.source_system_id = ir.source_system_id
       LEFT JOIN tenants t ON t.tenant_id = ir.tenant_id)
SELECT run_id, tenant_name, source_name, state, raw_count, staging_count,
       raw_count = staging_count AND raw_count > 0 AS counts_aligned,
       CASE WHEN state = 'FAILED' THEN 'Run failed — staging may be incomplete.'
            WHEN state IN ('RUNNING', 'CREATED') THEN 'Pipeline still running — counts may change.'
            WHEN raw_count > staging_count THEN 'Fewer staging rows: pipeline stopped before staging or partial failure.'
            WHEN raw_count < staging_count THEN 'Unexpected: more staging than raw (contact support).'
            WHEN raw_count = 0 THEN 'No raw records yet for this run.'
            ELSE '1:1 lineage — each raw row has one staging row.' END AS pipeline_note
FROM j
