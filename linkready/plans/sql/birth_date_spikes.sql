WITH months AS (
    SELECT
        sender, year, month,
        year::INT * 12 + month::INT AS n,
        count(DISTINCT family) AS n_families
    FROM $clean_records
    WHERE family <> '' AND month <> '' AND year <> ''
    GROUP BY sender, year, month
)
SELECT a.sender, a.year, a.month, a.n_families, coalesce(sum(b.n_families), 0)::BIGINT AS n_nearby
FROM months a
LEFT JOIN months b ON a.sender IS NOT DISTINCT FROM b.sender AND abs(a.n - b.n) BETWEEN 1 AND 12
GROUP BY a.sender, a.year, a.month, a.n_families
HAVING a.n_families >= 8 AND a.n_families > n_nearby / 4
