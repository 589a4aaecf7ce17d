-- `raw_rows` with the twelve clean fields, and whether the four basic ones are all filled.
WITH worded AS (SELECT *, regexp_extract_all(given_spaced, '[a-z]+') AS words FROM $normalized)
SELECT
    worded.*,
    replace(given_spaced, ' ', '') AS given,
    replace(family_spaced, ' ', '') AS family,
    given || family AS complete,
    coalesce(replace(name_group, ' ', ''), words[1], '') AS given_nickname,
    coalesce(words[1], '') AS given_first_word,
    if(len(words) > 1, words[2][1], '') AS given_middle_initial,
    if(len(words) > 1, array_to_string(words[2:], ''), '') AS given_all_but_first,
    if(len(words) > 1, array_to_string(words[:-2], ''), '') AS given_all_but_final,
    if(len(words) > 1, words[-1][1], '') AS given_final_initial,
    if(len(words) > 1, words[-1], '') AS given_final_word,
    given <> '' AND family <> '' AND month <> '' AND year <> '' AS usable
FROM worded
LEFT JOIN $scan_nickname_lookup entries ON raw_name = coalesce(words[1], '')
