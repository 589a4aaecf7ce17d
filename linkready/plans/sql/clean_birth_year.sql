SELECT record_id, yob, year
FROM $clean_rows
