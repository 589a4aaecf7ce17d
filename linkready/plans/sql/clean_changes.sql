-- Every change once, raw and clean.
WITH raw_rows AS (SELECT DISTINCT * FROM person_changes)
FROM $standardized
