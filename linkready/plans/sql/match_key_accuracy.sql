WITH verdicts AS (
    SELECT is_match, coalesce(list(key_no) FILTER (key_no IS NOT NULL), []) AS shared
    FROM $compare_reviewed_pairs
    LEFT JOIN $shared_keys USING (record_id, registry_id)
    GROUP BY record_id, registry_id, is_match
),
predictions AS (
    SELECT key_name, is_match, if(key_name = 'any', len(shared) > 0, key_no IN shared) AS predicted
    FROM (FROM $match_key_names UNION ALL SELECT NULL, 'any')
    LEFT JOIN verdicts ON true
)
SELECT
    key_name,
    count(*) FILTER (predicted AND is_match) AS true_pos,
    count(*) FILTER (predicted AND NOT is_match) AS false_pos,
    count(*) FILTER (NOT predicted AND is_match) AS false_neg,
    count(*) FILTER (NOT predicted AND NOT is_match) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS match_recall
FROM predictions
GROUP BY key_name
