-- Each distinct text of `texts` in ASCII, as a clean name, and its number of unlisted characters.
WITH cut AS (
    SELECT DISTINCT text, regexp_extract_all(text, '[\x00-\x7f]+|[^\x00-\x7f]') || [''] AS pieces
    FROM texts
    WHERE text IS NOT NULL
),
numbered AS (SELECT text, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut)
SELECT
    text,
    string_agg(if(unicode(piece) < 128, piece, ascii_text), '' ORDER BY place) AS folded,
    count(*) FILTER (unicode(piece) > 127 AND code_point IS NULL) AS n_unmapped,
    regexp_replace(lower(folded), '[^a-z ]', '', 'g') AS spaced
FROM numbered
LEFT JOIN ascii_folds ON code_point = unicode(piece)
GROUP BY text
