SELECT
    field,
    name,
    count(*) AS n_records,
    count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
    rank() OVER (PARTITION BY field ORDER BY count(*) DESC) AS name_rank
FROM $clean_records UNPIVOT (name FOR field IN (given_first_word, given_nickname, family))
WHERE name <> ''
GROUP BY field, name
