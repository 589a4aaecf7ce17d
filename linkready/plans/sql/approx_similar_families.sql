WITH names AS (
    SELECT
        family,
        count(registry_id) > 0 AS enrolled,
        list_distinct([(' ' || family || ' ')[i:i + 1] FOR i IN range(1, length(family) + 2)])
            AS pairs
    FROM (FROM $clean_records UNION ALL BY NAME FROM $clean_registry)
    WHERE family <> ''
    GROUP BY family
),
letter_pairs AS (SELECT family, enrolled, len(pairs) AS n, unnest(pairs) AS pair FROM names)
SELECT a.family, b.family AS registry_family, count(*) / (a.n + b.n - count(*)) AS similarity
FROM letter_pairs a
JOIN letter_pairs b USING (pair)
WHERE b.enrolled AND NOT a.enrolled
GROUP BY a.family, b.family, a.n, b.n
HAVING similarity >= 0.7
