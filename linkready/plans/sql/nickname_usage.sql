WITH entries AS (FROM $scan_nickname_lookup),
words AS (SELECT given_first_word AS word FROM $clean_records)
SELECT
    name_group,
    count(DISTINCT raw_name) AS n_aliases,
    count(DISTINCT word) AS n_aliases_used,
    count(word) AS n_via_alias,
    (
        SELECT count(*) FROM words direct
        WHERE direct.word = e.name_group AND direct.word NOT IN (SELECT raw_name FROM entries)
    ) AS n_direct
FROM entries e
LEFT JOIN words ON word = raw_name
GROUP BY name_group
