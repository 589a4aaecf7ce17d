WITH filled AS (
    SELECT record_id, registry_id, field, value
    FROM (FROM $clean_records UNION ALL BY NAME FROM $clean_registry)
    UNPIVOT (value FOR field IN (given, given_nickname, given_middle_initial, family, month, year))
    WHERE value <> ''
),
weights AS (
    SELECT
        registry_id, field, value,
        log2(count(*) OVER (PARTITION BY field) / count(*) OVER (PARTITION BY field, value)) AS bits
    FROM filled
    WHERE registry_id IS NOT NULL
),
candidates AS MATERIALIZED (
    SELECT DISTINCT record_id, pairs.registry_id, field, value
    FROM $shared_keys pairs
    JOIN filled USING (record_id)
),
scored AS (
    SELECT
        record_id,
        registry_id,
        sum(bits) AS score,
        max(sum(bits)) OVER (PARTITION BY record_id) AS best
    FROM candidates
    JOIN weights USING (registry_id, field, value)
    GROUP BY record_id, registry_id
)
SELECT
    record_id,
    min(registry_id) FILTER (score >= best - 1e-9) AS registry_id,
    max(score) AS score,
    count(*) AS n_candidates
FROM scored
GROUP BY record_id
