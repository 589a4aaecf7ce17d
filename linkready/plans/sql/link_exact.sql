SELECT
    record_id,
    CASE
        WHEN NOT a.usable THEN 'incomplete'
        WHEN count(b.registry_id) = 0 THEN 'unmatched'
        WHEN count(b.registry_id) = 1 THEN 'linked'
        ELSE 'ambiguous'
    END AS status,
    count(b.registry_id) AS n_candidates,
    if(n_candidates = 1, min(b.registry_id), NULL) AS registry_id
FROM $clean_records a
LEFT JOIN (FROM $clean_registry WHERE usable) b USING (usable, complete, month, year)
GROUP BY record_id, a.usable
