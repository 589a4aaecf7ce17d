-- Every registry row, raw and clean.
WITH raw_rows AS (FROM registry_records)
FROM $standardized
