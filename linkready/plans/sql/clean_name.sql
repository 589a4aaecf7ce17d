SELECT record_id, given_spaced, family_spaced, given, family
FROM $clean_rows
