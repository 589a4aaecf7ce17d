-- Every value of the cleaned files under its column name. Record 0 is the header.
WITH delivered AS (FROM $delivered_values)
FROM delivered WHERE name NOT IN ('name_first_middle', 'name_last', 'mob', 'yob')
UNION ALL
SELECT DISTINCT file_id, 0, field, field FROM delivered, $clean_field_names WHERE record_no = 0
UNION ALL
SELECT file_id, record_no, name, value
FROM $clean_delivered_records UNPIVOT (value FOR name IN (
    given, family, month, year, complete, given_nickname,
    given_first_word, given_middle_initial, given_all_but_first,
    given_all_but_final, given_final_initial, given_final_word
))
