SELECT
    record_id, sender, person_ref, note, extracted_at, received_at,
    given_spaced AS given, family_spaced AS family, month, year
FROM $clean_rows
