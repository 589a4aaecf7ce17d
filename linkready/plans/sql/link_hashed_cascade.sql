SELECT record_id, arg_min(registry_id, key_no) AS registry_id, min(key_no) AS key_no
FROM person_records
LEFT JOIN (FROM $shared_keys WHERE n_rows = 1) USING (record_id)
GROUP BY record_id
