WITH verdicts AS (
    SELECT
        record_id,
        registry_id,
        first(is_match ORDER BY is_match IS NULL, review_id DESC) AS is_match
    FROM reviewed_pairs
    GROUP BY record_id, registry_id
)
SELECT
    verdicts.*,
    nullif(a.given, '') = nullif(b.given, '') AS same_given,
    nullif(a.given_nickname, '') = nullif(b.given_nickname, '') AS same_nickname,
    nullif(a.given_middle_initial, '') = nullif(b.given_middle_initial, '') AS same_initial,
    nullif(a.family, '') = nullif(b.family, '') AS same_family,
    nullif(a.month, '') = nullif(b.month, '') AS same_month,
    nullif(a.year, '') = nullif(b.year, '') AS same_year,
    levenshtein(nullif(a.given, ''), nullif(b.given, ''))::INT AS given_distance,
    levenshtein(nullif(a.family, ''), nullif(b.family, ''))::INT AS family_distance
FROM verdicts
JOIN $clean_records a USING (record_id)
JOIN $clean_registry b USING (registry_id)
