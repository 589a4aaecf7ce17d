SELECT record_id, complete
FROM $clean_rows
