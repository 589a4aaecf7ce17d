WITH raw_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM person_records),
latin_folds AS MATERIALIZED (FROM ascii_folds WHERE code_point < 880),
runs AS (
    SELECT 1 AS run, * FROM $standardized
    UNION ALL
    SELECT
        2, * REPLACE (if(year_number BETWEEN 1900 AND 2020, year_number::INT::VARCHAR, '') AS year)
    FROM (
        WITH nicknames AS (FROM nickname_drafts), ascii_folds AS (FROM latin_folds)
        FROM $standardized
    )
),
compared AS (
    SELECT field, max(value) FILTER (run = 1) AS a, max(value) FILTER (run = 2) AS b
    FROM runs UNPIVOT (value FOR field IN (
        given, family, month, year, complete, given_nickname,
        given_first_word, given_middle_initial, given_all_but_first,
        given_all_but_final, given_final_initial, given_final_word
    ))
    GROUP BY field, row_no
)
SELECT
    field,
    count(*) FILTER (a = b) AS n_same,
    count(*) FILTER (a <> '' AND b = '') AS n_blanked,
    count(*) FILTER (a = '' AND b <> '') AS n_filled,
    count(*) FILTER (a <> b AND a <> '' AND b <> '') AS n_changed
FROM $clean_field_names fields
LEFT JOIN compared USING (field)
GROUP BY field
