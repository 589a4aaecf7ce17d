WITH spellings AS (
    SELECT family, name_last, count(*) AS n FROM $clean_records WHERE family <> '' GROUP BY ALL
)
SELECT
    family,
    sum(n)::BIGINT AS n_records,
    count(*) AS n_spellings,
    first(name_last ORDER BY n DESC, name_last) AS top_spelling,
    max(n) AS top_records
FROM spellings
GROUP BY family
HAVING n_spellings > 1
