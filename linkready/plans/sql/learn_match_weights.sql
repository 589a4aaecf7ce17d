WITH filled AS (
    SELECT record_id, registry_id, field, value
    FROM (FROM $clean_records UNION ALL BY NAME FROM $clean_registry) UNPIVOT (value FOR field IN (
        given, family, month, year, complete, given_nickname,
        given_first_word, given_middle_initial, given_all_but_first,
        given_all_but_final, given_final_initial, given_final_word
    ))
    WHERE value <> ''
),
matches AS (FROM $compare_reviewed_pairs WHERE is_match),
ours AS MATERIALIZED (
    SELECT record_id, matches.registry_id, field, value FROM matches JOIN filled USING (record_id)
),
matched AS (
    SELECT field, (count(*) FILTER (ours.value = theirs.value) + 1) / (count(*) + 2) AS rate
    FROM ours
    JOIN filled theirs USING (registry_id, field)
    GROUP BY field
),
any_pair AS (
    SELECT field, (sum(a * b) + 1) / (sum(a) * sum(b) + 2) AS rate
    FROM (
        SELECT field, count(record_id) AS a, count(registry_id) AS b
        FROM filled
        GROUP BY field, value
    )
    GROUP BY field
)
SELECT
    field,
    coalesce(matched.rate, 0.5) AS m,
    coalesce(any_pair.rate, 0.5) AS u,
    log2(m / u) AS agree_weight,
    log2((1 - m) / (1 - u)) AS disagree_weight
FROM $clean_field_names
LEFT JOIN matched USING (field)
LEFT JOIN any_pair USING (field)
