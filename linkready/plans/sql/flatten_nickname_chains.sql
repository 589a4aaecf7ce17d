WITH RECURSIVE entries AS (FROM $draft_entries WHERE raw_name <> name_group),
walks AS (
    SELECT raw_name, name_group AS reached, [raw_name] AS visited FROM entries
    UNION ALL
    SELECT walks.raw_name, name_group, list_append(visited, reached)
    FROM walks
    JOIN entries ON entries.raw_name = reached
    WHERE NOT list_contains(visited, reached)
),
ends AS (FROM walks WHERE reached NOT IN (SELECT raw_name FROM entries))
SELECT raw_name, reached AS final_group, len(visited)::INT AS hops, reached IS NULL AS endless
FROM entries
LEFT JOIN ends USING (raw_name)
