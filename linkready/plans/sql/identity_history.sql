WITH states AS (
    SELECT *, if(is_delete, 'deleted', concat_ws(',', given, family, month, year)) AS state
    FROM $record_states
),
starts AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY record_id ORDER BY state_no)
),
runs AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY record_id ORDER BY state_no) AS valid_to
    FROM starts
)
SELECT
    record_id,
    (row_number() OVER (PARTITION BY record_id ORDER BY state_no))::INT AS version_no,
    given, family, month, year, changed_at AS valid_from, valid_to
FROM runs
WHERE NOT is_delete
