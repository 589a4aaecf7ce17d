-- Each record's original row and its changes, numbered in the order in which they took effect.
SELECT
    *,
    row_number() OVER (PARTITION BY record_id ORDER BY changed_at NULLS FIRST, change_id)
        AS state_no
FROM (SELECT *, false AS is_delete FROM $clean_records UNION ALL BY NAME FROM $clean_changes)
