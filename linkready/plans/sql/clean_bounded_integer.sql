SELECT record_id, mob, yob, month, year
FROM $clean_rows
