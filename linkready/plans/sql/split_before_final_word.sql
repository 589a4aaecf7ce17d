SELECT record_id, given_all_but_final, given_final_initial, given_final_word
FROM $clean_rows
