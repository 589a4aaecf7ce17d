SELECT record_id, given_first_word, given_middle_initial, given_all_but_first
FROM $clean_rows
