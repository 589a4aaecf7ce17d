WITH firsts AS (
    SELECT
        record_id,
        given_first_word AS given_word,
        regexp_extract(family_spaced, '[a-z]+') AS family_word
    FROM $clean_records
    WHERE given <> '' AND family <> ''
),
uses AS (
    SELECT word, count(*) FILTER (role = 'given_word') AS g, count(*) - g AS f
    FROM firsts UNPIVOT (word FOR role IN (given_word, family_word))
    GROUP BY word
)
SELECT
    firsts.*,
    a.f / (a.f + a.g) AS given_as_family_share,
    b.g / (b.f + b.g) AS family_as_given_share
FROM firsts
JOIN uses a ON a.word = given_word
JOIN uses b ON b.word = family_word
WHERE a.f > a.g AND b.g > b.f
