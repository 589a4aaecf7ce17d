WITH respelled AS (
    WITH texts AS (SELECT unnest([name_first_middle, name_last]) AS text FROM native_records)
    FROM $respelled_texts
),
names AS (
    SELECT
        text,
        regexp_extract_all(respelled, '[^\PL\p{Lm}\x00-\x7f]') AS unread,
        [
            if(
                list_contains(unread, letter),
                'u' || translate(
                    printf('%05x', unicode(letter)), '0123456789abcdef', 'abcdefghijklmnop'
                ),
                lower(regexp_replace(letter, '[^A-Za-z ]', ''))
            )
            FOR letter IN string_split(respelled, '')
        ] AS pieces,
        array_to_string(pieces, '') AS spaced
    FROM respelled
)
SELECT
    record_id,
    coalesce(g.spaced, '') AS given_spaced,
    coalesce(f.spaced, '') AS family_spaced,
    len(list_distinct(coalesce(g.unread, []) || coalesce(f.unread, []))) AS n_unread
FROM native_records
LEFT JOIN names g ON g.text = name_first_middle
LEFT JOIN names f ON f.text = name_last
