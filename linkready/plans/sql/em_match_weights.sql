WITH RECURSIVE comparisons AS (
    SELECT unnest(['same_nickname', 'same_initial', 'same_family', 'same_month', 'same_year'])
        AS comparison
),
outcomes AS MATERIALIZED (
    SELECT record_id, registry_id, comparison, same
    FROM $compare_reviewed_pairs UNPIVOT INCLUDE NULLS (
        same FOR comparison IN (same_nickname, same_initial, same_family, same_month, same_year)
    )
),
estimates AS (
    SELECT 0 AS step, comparison, 0.9::DOUBLE AS m, 0.1::DOUBLE AS u, 0.5::DOUBLE AS share
    FROM comparisons
    UNION ALL
    SELECT
        step + 1,
        comparison,
        least(0.999999, greatest(0.000001, coalesce(weighted_avg(same::INT, a / (a + b)), m))),
        least(0.999999, greatest(0.000001, coalesce(weighted_avg(same::INT, b / (a + b)), u))),
        least(0.999999, greatest(0.000001, avg(a / (a + b))))
    FROM (
        SELECT
            *,
            share * product(CASE same WHEN true THEN m WHEN false THEN 1 - m ELSE 1 END)
                OVER pair AS a,
            (1 - share) * product(CASE same WHEN true THEN u WHEN false THEN 1 - u ELSE 1 END)
                OVER pair AS b
        FROM estimates
        LEFT JOIN outcomes USING (comparison)
        WHERE step < 20
        WINDOW pair AS (PARTITION BY record_id, registry_id)
    )
    GROUP BY step, comparison, m, u
)
SELECT comparison, m, u, share AS match_share FROM estimates WHERE step = 20
