WITH clean AS (FROM $clean_records)
SELECT
    record_id,
    key_no,
    key_name,
    sha256(array_to_string(['example-salt', key_name] || parts, '|')) AS token
FROM $keyed_rows
