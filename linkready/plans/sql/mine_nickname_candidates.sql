WITH words AS (
    SELECT DISTINCT sender, person_ref, family, given_first_word AS word, given_nickname
    FROM $clean_records
    WHERE sender <> '' AND person_ref <> '' AND family <> '' AND length(word) > 1
),
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM words)
SELECT
    a.word AS word_a,
    b.word AS word_b,
    count(*) AS n_people,
    a.n AS n_people_a,
    b.n AS n_people_b,
    n_people / least(a.n, b.n) AS confidence
FROM counted a
JOIN counted b USING (sender, person_ref, family)
WHERE a.word < b.word AND a.given_nickname <> b.given_nickname
GROUP BY a.word, b.word, a.n, b.n
