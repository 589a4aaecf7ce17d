WITH clean AS (FROM $clean_registry), keyed AS (FROM $keyed_rows)
SELECT a.registry_id, b.registry_id AS first_registry_id, key_no
FROM keyed a
JOIN keyed b USING (key_no, parts)
WHERE b.registry_id < a.registry_id
QUALIFY row_number() OVER (PARTITION BY a.registry_id ORDER BY key_no, b.registry_id) = 1
