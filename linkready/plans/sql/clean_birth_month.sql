SELECT record_id, mob, month
FROM $clean_rows
