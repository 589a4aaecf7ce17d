WITH numbered AS (SELECT row_number() OVER () AS row_no, * FROM $clean_rows),
names AS (
    SELECT row_no, unnest([name_first_middle, name_last]) AS raw, unnest([given, family]) AS clean
    FROM numbered
),
letters AS (
    SELECT row_no, clean, unicode(unnest(regexp_extract_all(raw, '[^\x00-\x7f]'))) AS point
    FROM names
)
SELECT
    point::BIGINT AS code_point,
    count(*) AS n_occurrences,
    count(DISTINCT row_no) AS n_rows,
    count(DISTINCT row_no) FILTER (clean = '') AS n_rows_blanked
FROM letters
WHERE point NOT IN (SELECT code_point FROM ascii_folds)
GROUP BY point
