WITH texts AS (
    SELECT 'mob' AS field, mob AS text, sender, 1 AS low, 12 AS high FROM person_records
    UNION ALL
    SELECT 'yob', yob, sender, 1902, 2010 FROM person_records
)
SELECT
    field,
    text AS raw_value,
    CASE
        WHEN regexp_full_match(coalesce(text, ''), '[\t-\r\x85\pZ]*') THEN 'missing'
        WHEN number < low THEN 'too_low'
        WHEN number > high THEN 'too_high'
        ELSE 'not_integer'
    END AS reason,
    count(*) AS n_rows,
    count(DISTINCT sender) AS n_senders
FROM texts
LEFT JOIN $parsed_integers integers USING (text)
WHERE number IS NULL OR number NOT BETWEEN low AND high
GROUP BY ALL
