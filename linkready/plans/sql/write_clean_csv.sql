-- The clean rows as they come back from CSV: all text, never null, and every line end an LF.
SELECT
    complete, family, given, given_all_but_final, given_all_but_first, given_final_initial,
    given_final_word, given_first_word, given_middle_initial, given_nickname, month,
    regexp_replace(coalesce(note, ''), '\r\n?', chr(10), 'g') AS note,
    regexp_replace(coalesce(person_ref, ''), '\r\n?', chr(10), 'g') AS person_ref,
    record_id::VARCHAR AS record_id,
    regexp_replace(coalesce(sender, ''), '\r\n?', chr(10), 'g') AS sender,
    year
FROM $clean_rows
