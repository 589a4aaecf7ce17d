-- The fields of every record of the delivered files that are UTF-8. Record 0 is the header.
WITH decoded AS (
    SELECT file_id, regexp_replace(try(decode(body)), '^\x{FEFF}', '') AS text FROM csv_deliveries
),
cut AS (
    SELECT
        file_id,
        regexp_extract_all(
            chr(10) || regexp_replace(text, '\r\n?', chr(10), 'g'),
            '\n((?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*)',
            1
        ).list_filter(lambda line, place: place = 1 OR line <> '') AS lines
    FROM decoded
),
numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM cut
)
SELECT
    file_id,
    record_no,
    [
        replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
        || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
        FOR field IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,\n]*)', 1)
    ] AS fields
FROM numbered
