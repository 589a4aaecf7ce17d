SELECT
    sender,
    person_ref,
    count(*) AS n_records,
    count(DISTINCT nullif(given_nickname, '')) AS n_nicknames,
    count(DISTINCT nullif(family, '')) AS n_families,
    count(DISTINCT nullif(month, '')) AS n_months,
    count(DISTINCT nullif(year, '')) AS n_years
FROM $clean_records
WHERE sender <> '' AND person_ref <> ''
GROUP BY sender, person_ref
HAVING greatest(n_nicknames, n_families, n_months, n_years) > 1
