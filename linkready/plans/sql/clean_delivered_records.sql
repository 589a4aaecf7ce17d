-- Every record of an accepted file, raw and clean.
WITH raw_rows AS (FROM $scan_people_csv)
FROM $standardized
