SELECT
    sender,
    name AS column_name,
    CASE
        WHEN name IN ('name_first_middle', 'name_last', 'mob', 'yob') THEN 'required'
        WHEN strlen(name) = length(name) AND lower(name) IN $clean_field_names THEN 'reserved'
        ELSE 'passed_through'
    END AS role,
    count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, unnest(fields) AS name FROM $delivered_lines WHERE record_no = 0)
JOIN csv_deliveries USING (file_id)
GROUP BY sender, name
