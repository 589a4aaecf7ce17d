WITH identities AS (
    SELECT *, count(*) OVER (PARTITION BY sender) AS n
    FROM (SELECT DISTINCT sender, complete, month, year FROM $clean_records WHERE usable)
)
SELECT
    a.sender AS sender_a,
    b.sender AS sender_b,
    count(*) AS n_shared,
    n_shared / (a.n + b.n - n_shared) AS jaccard
FROM identities a
JOIN identities b USING (complete, month, year)
WHERE a.sender < b.sender
GROUP BY a.sender, b.sender, a.n, b.n
