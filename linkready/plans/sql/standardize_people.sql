SELECT
    record_id, sender, person_ref, note, extracted_at, received_at,
    given, family, month, year, complete, given_nickname,
    given_first_word, given_middle_initial, given_all_but_first,
    given_all_but_final, given_final_initial, given_final_word
FROM $clean_rows
