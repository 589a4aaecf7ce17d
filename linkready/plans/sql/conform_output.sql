WITH written AS (FROM $written_values WHERE record_no > 0),
names AS (SELECT name FROM written UNION SELECT field FROM $clean_field_names)
SELECT
    name AS column_name,
    (row_number() OVER (ORDER BY name))::INT AS column_no,
    count(*) FILTER (value <> '') AS n_filled,
    (SELECT count(*) FROM written WHERE written.name = 'given') - n_filled AS n_empty
FROM names
LEFT JOIN written USING (name)
GROUP BY name
