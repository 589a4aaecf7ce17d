WITH lines AS (FROM $delivered_lines),
reserved AS (SELECT list(field) AS names FROM $clean_field_names),
headers AS (
    SELECT
        file_id,
        len(fields) AS width,
        [n FOR n IN ['name_first_middle', 'name_last', 'mob', 'yob'] IF n NOT IN fields] AS absent,
        [n FOR n IN fields IF strlen(n) = length(n) AND lower(n) IN names][1] AS shadowed
    FROM lines, reserved
    WHERE record_no = 0
),
shapes AS (
    SELECT file_id, min(record_no) FILTER (len(fields) > width) AS too_long, max(record_no) AS n
    FROM lines
    JOIN headers USING (file_id)
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN width IS NULL THEN 'bad_encoding'
        WHEN len(absent) > 0 THEN 'missing_column'
        WHEN shadowed IS NOT NULL THEN 'reserved_column'
        WHEN too_long IS NOT NULL THEN 'long_record'
        ELSE 'ok'
    END AS status,
    CASE status
        WHEN 'missing_column' THEN array_to_string(absent, ',')
        WHEN 'reserved_column' THEN shadowed
        WHEN 'long_record' THEN too_long::VARCHAR
    END AS detail,
    if(status = 'ok', n, NULL) AS n_records
FROM csv_deliveries
LEFT JOIN headers USING (file_id)
LEFT JOIN shapes USING (file_id)
