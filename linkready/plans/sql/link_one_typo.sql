WITH pairs AS (
    SELECT record_id, registry_id, damerau_levenshtein(a.complete, b.complete) AS edits
    FROM $clean_records a
    JOIN $clean_registry b USING (month, year)
    WHERE a.usable AND b.usable AND abs(length(a.complete) - length(b.complete)) <= 1
)
SELECT record_id, min(registry_id) AS registry_id, count(*) AS n_candidates
FROM pairs
WHERE edits <= 1
GROUP BY record_id
HAVING min(edits) = 1
