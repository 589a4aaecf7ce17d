WITH RECURSIVE pooled AS (FROM $scan_nickname_lookup UNION FROM $draft_entries),
texts AS (SELECT unnest([raw_name, name_group]) AS text FROM pooled),
cleaned AS (SELECT text, replace(spaced, ' ', '') AS name FROM $folded_texts WHERE name <> ''),
entries AS (
    SELECT a.name AS alias, b.name AS label
    FROM pooled
    JOIN cleaned a ON a.text = raw_name
    JOIN cleaned b ON b.text = name_group
),
edges AS (SELECT unnest([alias, label]) AS here, unnest([label, alias]) AS there FROM entries),
reach AS (
    SELECT label, label AS name FROM entries
    UNION
    SELECT label, there FROM reach JOIN edges ON here = name
)
SELECT
    name AS raw_name,
    min(label) AS name_group,
    count(*) OVER (PARTITION BY min(label)) AS group_size
FROM reach
GROUP BY name
QUALIFY raw_name <> name_group
