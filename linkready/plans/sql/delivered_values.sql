-- The value under each header name, for every line of an accepted file. Record 0 is the header.
WITH lines AS (FROM $delivered_lines),
names AS (
    SELECT file_id, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
    FROM lines
    WHERE record_no = 0
        AND file_id IN (SELECT file_id FROM $validate_delivered_files WHERE status = 'ok')
)
SELECT file_id, record_no, name, arg_max(coalesce(fields[place], ''), place) AS value
FROM lines
JOIN names USING (file_id)
GROUP BY ALL
