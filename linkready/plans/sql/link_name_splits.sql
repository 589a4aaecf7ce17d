WITH sides AS (
    SELECT
        record_id, registry_id, family, month, year,
        list_filter(
            [given, given_first_word, given_all_but_first, given_all_but_final, given_final_word],
            lambda form: length(form) > 1
        ) AS forms
    FROM (FROM $clean_records UNION ALL BY NAME FROM $clean_registry)
    WHERE family <> '' AND month <> '' AND year <> ''
),
pairs AS (
    SELECT a.record_id, b.registry_id, list_unique(list_intersect(a.forms, b.forms)) AS n
    FROM sides a
    JOIN sides b USING (family, month, year)
    WHERE a.record_id IS NOT NULL AND b.registry_id IS NOT NULL
)
SELECT
    record_id,
    first(registry_id ORDER BY n DESC, registry_id) AS registry_id,
    max(n)::INT AS n_shared_forms,
    count(*) AS n_candidates
FROM pairs
WHERE n > 0
GROUP BY record_id
