SELECT
    record_id, change_id, sender, person_ref,
    given, family, month, year, complete, given_nickname,
    given_first_word, given_middle_initial, given_all_but_first,
    given_all_but_final, given_final_initial, given_final_word
FROM $record_states
QUALIFY state_no = max(state_no) OVER (PARTITION BY record_id) AND NOT is_delete
