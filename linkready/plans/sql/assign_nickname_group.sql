SELECT record_id, given_first_word, given_nickname
FROM $clean_rows
