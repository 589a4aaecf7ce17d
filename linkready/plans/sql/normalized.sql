-- `raw_rows` with their clean names, spaces kept, and their birth month and year.
WITH names AS (
    WITH texts AS (SELECT unnest([name_first_middle, name_last]) AS text FROM raw_rows)
    FROM $folded_texts
),
integers AS (
    WITH texts AS (SELECT unnest([mob, yob]) AS text FROM raw_rows)
    FROM $parsed_integers
)
SELECT
    raw_rows.*,
    coalesce(g.spaced, '') AS given_spaced,
    coalesce(f.spaced, '') AS family_spaced,
    if(m.number BETWEEN 1 AND 12, m.number::INT::VARCHAR, '') AS month,
    if(y.number BETWEEN 1902 AND 2010, y.number::INT::VARCHAR, '') AS year,
    y.number AS year_number
FROM raw_rows
LEFT JOIN names g ON g.text = name_first_middle
LEFT JOIN names f ON f.text = name_last
LEFT JOIN integers m ON m.text = mob
LEFT JOIN integers y ON y.text = yob
