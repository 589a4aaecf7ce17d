-- Every person row, repeats included, raw and clean.
WITH raw_rows AS (FROM person_records)
FROM $standardized
