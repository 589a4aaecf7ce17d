WITH rules AS (
    SELECT unnest(['family', 'family_year', 'nickname_birth', 'complete', 'birth']) AS rule
),
blocked AS (
    SELECT
        record_id,
        registry_id,
        rule,
        CASE rule
            WHEN 'family' THEN [family]
            WHEN 'family_year' THEN [family, year]
            WHEN 'nickname_birth' THEN [given_nickname, month, year]
            WHEN 'complete' THEN [complete]
            WHEN 'birth' THEN [month, year]
        END AS block
    FROM (FROM $clean_records UNION ALL BY NAME FROM $clean_registry), rules
    WHERE NOT list_contains(block, '')
),
blocks AS (
    SELECT rule, count(record_id) * count(registry_id) AS n FROM blocked GROUP BY rule, block
),
matches AS (SELECT record_id, registry_id FROM $compare_reviewed_pairs WHERE is_match),
kept AS (
    SELECT rule
    FROM matches
    JOIN (SELECT record_id, rule, block FROM blocked) USING (record_id)
    JOIN (SELECT registry_id, rule, block FROM blocked) USING (registry_id, rule, block)
)
SELECT
    rule,
    count(*) FILTER (n > 0) AS n_blocks,
    coalesce(sum(n), 0)::BIGINT AS n_pairs,
    coalesce(max(n), 0) AS largest_block,
    (SELECT count(*) FROM kept WHERE kept.rule = rules.rule)
        / (SELECT nullif(count(*), 0) FROM matches) AS match_recall
FROM rules
LEFT JOIN blocks USING (rule)
GROUP BY rule
