-- Config rows breaking a uniqueness rule, per table and key.
SELECT 'canonical_fields' AS table_name, concat_ws('|', tenant_id, entity_type, canonical_field_name) AS key_text,
       count(*) AS n, list_sort(list(field_id)) AS ids
FROM canonical_fields GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'transformation_rules', concat_ws('|', tenant_id, upper(rule_code)), count(*), list_sort(list(rule_id))
FROM transformation_rules GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'standardization_rules', concat_ws('|', tenant_id, upper(rule_code)), count(*), list_sort(list(rule_id))
FROM standardization_rules GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'field_mappings', concat_ws('|', tenant_id, source_system_id, entity_type, source_field_name), count(*),
       list_sort(list(mapping_id))
FROM field_mappings WHERE status = 'ACTIVE' GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'source_systems', concat_ws('|', tenant_id, upper(source_code)), count(*), list_sort(list(source_system_id))
FROM source_systems GROUP BY 2 HAVING count(*) >= 2
