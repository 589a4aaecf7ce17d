WITH clean AS (
    SELECT 'person_records' AS side, * FROM $clean_records
    UNION ALL BY NAME
    SELECT 'registry_records' AS side, * FROM $clean_registry
),
sizes AS (SELECT side, key_name, count(*) AS n FROM $keyed_rows GROUP BY side, key_name, parts)
SELECT
    side,
    key_name,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    (SELECT count(*) FROM clean WHERE clean.side = sides.side) - n_rows AS n_without,
    count(n) AS n_groups,
    count(*) FILTER (n = 1) AS n_unique,
    coalesce(max(n), 0) AS largest_group,
    coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_pairs
FROM (VALUES ('person_records'), ('registry_records')) sides(side)
CROSS JOIN $match_key_names
LEFT JOIN sizes USING (side, key_name)
GROUP BY side, key_name
