WITH entries AS (
    SELECT 'nicknames' AS lookup, * FROM $scan_nickname_lookup
    UNION ALL
    SELECT 'nickname_drafts', * FROM $draft_entries
)
SELECT lookup, name, if(count(DISTINCT role) = 2, 'chained', 'not_normalized') AS rule
FROM entries UNPIVOT (name FOR role IN (raw_name, name_group))
GROUP BY lookup, name
HAVING count(DISTINCT role) = 2 OR NOT regexp_full_match(name, '[a-z]+')
