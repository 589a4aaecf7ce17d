WITH compared AS (
    SELECT
        sender,
        unnest(['given', 'family', 'month', 'year']) AS field,
        unnest([name_first_middle, name_last, mob, yob]) AS raw,
        unnest([given, family, month, year]) AS clean
    FROM $clean_rows
),
outcomes AS (
    SELECT
        sender,
        field,
        CASE
            WHEN regexp_full_match(coalesce(raw, ''), '[\t-\r\x85\pZ]*') THEN 'missing'
            WHEN clean = '' THEN 'blanked'
            WHEN clean = translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                THEN 'kept'
            ELSE 'altered'
        END AS outcome
    FROM compared
)
SELECT
    sender,
    field,
    count(*) AS n_rows,
    count(*) FILTER (outcome = 'missing') AS n_missing,
    count(*) FILTER (outcome = 'blanked') AS n_blanked,
    count(*) FILTER (outcome = 'kept') AS n_kept,
    count(*) FILTER (outcome = 'altered') AS n_altered,
    (n_kept + n_altered) / n_rows AS usable_share
FROM outcomes
GROUP BY sender, field
