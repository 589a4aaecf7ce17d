-- Every record once, raw and clean.
WITH raw_rows AS (SELECT DISTINCT * FROM person_records)
FROM $standardized
