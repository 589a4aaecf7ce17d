WITH pairs AS (
    SELECT
        record_id,
        registry_id,
        abs(try_cast(a.year AS INT) - try_cast(b.year AS INT)) AS year_gap,
        a.month <> '' AND b.month <> '' AS month_agrees
    FROM $clean_records a
    JOIN $clean_registry b USING (complete)
    WHERE '' NOT IN (a.given, a.family, b.given, b.family)
        AND year_gap <= 2
        AND (a.month = b.month OR NOT month_agrees)
)
SELECT *, count(*) OVER (PARTITION BY record_id) AS n_candidates
FROM pairs
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY year_gap, month_agrees DESC, registry_id
) = 1
