-- Each distinct text of `texts` after the agreed spellings and folds, one rule at a time.
WITH RECURSIVE rules AS (
    SELECT letters, word_end, ascii_text, rule_no FROM script_spellings
    UNION ALL
    SELECT chr(code_point::INT), false, ascii_text, NULL FROM ascii_folds
),
places AS (SELECT DISTINCT text, unnest(range(1, length(text) + 1)) AS place FROM texts),
cuts AS (
    SELECT *, substr(text, place, width) AS letters, substr(text, place + width) AS rest
    FROM places, (SELECT DISTINCT length(letters) AS width FROM rules)
),
best AS MATERIALIZED (
    SELECT text, place, letters, ascii_text
    FROM cuts
    JOIN rules USING (letters)
    WHERE NOT (word_end AND regexp_matches(rest, '^[\x{200C}\x{200D}]*[\pL\pM]'))
    QUALIFY row_number() OVER (
        PARTITION BY text, place
        ORDER BY length(letters) DESC, word_end DESC, rule_no DESC NULLS LAST
    ) = 1
),
walk AS (
    SELECT DISTINCT text, 1::BIGINT AS place, '' AS respelled FROM texts
    UNION ALL
    SELECT
        text,
        place + coalesce(length(letters), 1),
        respelled || coalesce(ascii_text, substr(text, place, 1))
    FROM walk
    LEFT JOIN best USING (text, place)
    WHERE place <= length(text)
)
SELECT text, respelled FROM walk WHERE place > length(text)
