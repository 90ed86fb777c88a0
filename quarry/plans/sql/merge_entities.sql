WITH named AS (SELECT *, lower(regexp_replace(entity_name, '^[\x09-\x0D\x1C-\x20\x{85}\p{Z}]+|[\x09-\x0D\x1C-\x20\x{85}\p{Z}]+$', '', 'g')) AS party_name
               FROM entity WHERE NOT is_deleted),
     parties AS (SELECT entity_id,
                        first_value(entity_id) OVER (PARTITION BY tenant_id, entity_type, party_name ORDER BY created_at, entity_id) AS survivor_id
                 FROM named
                 WHERE party_name NOT IN ('unnamed', '', 'null', 'none', 'n/a', 'na', 'nil', '#n/a', 'undefined', 'unknown', '-', '--', '0', 'false'))
SELECT entity_id, survivor_id,
       (SELECT count(*) FROM entity_attribute a WHERE a.entity_id = p.entity_id) AS attributes,
       (SELECT count(*) FROM entity_signal s WHERE s.entity_id = p.entity_id) AS signals,
       (SELECT count(*) FROM entity_relationship r WHERE p.entity_id IN (r.source_entity_id, r.target_entity_id)) AS links,
       (SELECT count(*) FROM entity c WHERE c.parent_entity_id = p.entity_id) AS children
FROM parties p
WHERE entity_id <> survivor_id
