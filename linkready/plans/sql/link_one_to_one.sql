-- Every pass marks the pairs that beat all their rivals and hands the untouched ones to the next.
WITH RECURSIVE pairs AS (
    SELECT sender, person_ref, registry_id, min(key_no) AS key_no
    FROM $shared_keys
    JOIN person_records USING (record_id)
    WHERE sender <> '' AND person_ref <> ''
    GROUP BY ALL
),
passes AS (
    SELECT *, false AS accepted, true AS fresh FROM pairs
    UNION ALL
    SELECT
        sender, person_ref, registry_id, key_no,
        count(*) OVER (PARTITION BY sender, person_ref ORDER BY key_no) = 1
            AND count(*) OVER (PARTITION BY sender, registry_id ORDER BY key_no) = 1,
        false
    FROM (
        FROM passes
        QUALIFY bool_or(accepted OR fresh) OVER (PARTITION BY sender)
            AND NOT bool_or(accepted) OVER (PARTITION BY sender, person_ref)
            AND NOT bool_or(accepted) OVER (PARTITION BY sender, registry_id)
    )
)
SELECT sender, person_ref, registry_id, key_no FROM passes WHERE accepted
