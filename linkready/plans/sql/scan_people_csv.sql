SELECT
    file_id,
    record_no,
    max(value) FILTER (name = 'person_ref') AS person_ref,
    max(value) FILTER (name = 'name_first_middle') AS name_first_middle,
    max(value) FILTER (name = 'name_last') AS name_last,
    max(value) FILTER (name = 'mob') AS mob,
    max(value) FILTER (name = 'yob') AS yob,
    max(value) FILTER (name = 'note') AS note
FROM $delivered_values
WHERE record_no > 0
GROUP BY ALL
