-- Platform-wide counts with a warning when no source system exists.
SELECT (SELECT count(*) FROM tenants) AS tenants,
       (SELECT count(*) FROM source_systems) AS sources,
       (SELECT count(*) FROM source_systems WHERE is_active) AS active_sources,
       (SELECT count(*) FROM ingestion_runs) AS runs,
       CASE WHEN (SELECT count(*) FROM source_systems) = 0 THEN 'NO_SOURCES' END AS warning
