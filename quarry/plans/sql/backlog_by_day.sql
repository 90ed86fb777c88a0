-- Rows waiting at the end of every day, counted anew for each day.
WITH times AS (
    SELECT tenant_id, created_at AS moment FROM raw_records
    UNION ALL SELECT tenant_id, unnest([created_at, normalized_at]) FROM staging_entities
    UNION ALL SELECT tenant_id, unnest([created_at, resolved_at]) FROM mapping_errors
), days AS (
    SELECT tenant_id, CAST(unnest(generate_series(CAST(min(moment) AS DATE), CAST(max(moment) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM times GROUP BY tenant_id
), waits AS (
    SELECT r.tenant_id, 1 AS stage, CAST(r.created_at AS DATE) AS since, CAST(min(s.created_at) AS DATE) AS until
    FROM raw_records r LEFT JOIN staging_entities s USING (raw_record_id) GROUP BY r.tenant_id, r.raw_record_id, r.created_at
    UNION ALL SELECT tenant_id, 2, CAST(created_at AS DATE), CAST(normalized_at AS DATE) FROM staging_entities WHERE state <> 'REJECTED'
    UNION ALL SELECT tenant_id, 3, CAST(created_at AS DATE), CAST(resolved_at AS DATE) FROM mapping_errors
)
SELECT d.tenant_id, d.day, count(*) FILTER (w.stage = 1) AS unstaged, count(*) FILTER (w.stage = 2) AS unnormalized, count(*) FILTER (w.stage = 3) AS open_errors
FROM days d LEFT JOIN waits w ON w.tenant_id = d.tenant_id AND w.since <= d.day AND (w.until IS NULL OR w.until > d.day)
GROUP BY d.tenant_id, d.day
