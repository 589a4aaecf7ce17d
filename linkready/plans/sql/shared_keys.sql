-- Every key that a record shares with a registry row, and with how many rows it shares that key.
SELECT record_id, registry_id, key_no, count(*) OVER (PARTITION BY record_id, key_no) AS n_rows
FROM (WITH clean AS (FROM $clean_records) FROM $keyed_rows) ours
JOIN (WITH clean AS (FROM $clean_registry) FROM $keyed_rows) theirs USING (key_no, parts)
