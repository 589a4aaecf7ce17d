-- The rows of `clean`, once for each match key that they have, with the key's parts.
SELECT
    *,
    CASE key_no
        WHEN 1 THEN [complete, month, year]
        WHEN 2 THEN [given_first_word, given_middle_initial, family, month, year]
        WHEN 3 THEN [given_first_word, family, month, year]
        WHEN 4 THEN [given_nickname, family, month, year]
        WHEN 5 THEN [complete, year]
    END AS parts
FROM clean, $match_key_names
WHERE given <> '' AND family <> '' AND NOT list_contains(parts, '')
