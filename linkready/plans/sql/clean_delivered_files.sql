SELECT
    file_id,
    record_no,
    string_agg(
        if(regexp_matches(value, '[,"\r\n]'), '"' || replace(value, '"', '""') || '"', value),
        ',' ORDER BY name
    ) AS line
FROM $written_values
GROUP BY ALL
