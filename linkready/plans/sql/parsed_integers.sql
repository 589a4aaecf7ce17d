-- Each distinct text of `texts` that spells an integer, with its value.
-- The digits of a script are ten code points in a row, and such rows may follow each other.
WITH points AS (
    SELECT point::INT AS point, point - row_number() OVER (ORDER BY point) AS run
    FROM (SELECT * FROM range(48, 55296) UNION ALL SELECT * FROM range(57344, 131072)) t(point)
    WHERE regexp_full_match(chr(point::INT), '\p{Nd}')
),
digits AS (
    SELECT string_agg(chr(point), '' ORDER BY point) AS written,
           string_agg(value::VARCHAR, '' ORDER BY point) AS plain
    FROM (SELECT point, (point - min(point) OVER (PARTITION BY run)) % 10 AS value FROM points)
)
SELECT DISTINCT
    text,
    translate(regexp_replace(text, '[^-\p{Nd}]', '', 'g'), written, plain)::DOUBLE AS number
FROM texts, digits
WHERE regexp_full_match(text, '[\t-\r\x85\pZ]*[+-]?\p{Nd}+(_\p{Nd}+)*[\t-\r\x85\pZ]*')
