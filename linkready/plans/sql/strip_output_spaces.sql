SELECT record_id, sender, person_ref, note, extracted_at, received_at, given, family, month, year
FROM $clean_rows
