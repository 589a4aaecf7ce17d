SELECT
    raw_name,
    CASE
        WHEN a.name_group IS NULL THEN 'added'
        WHEN b.name_group IS NULL THEN 'removed'
        ELSE 'regrouped'
    END AS change_kind,
    a.name_group AS old_group,
    b.name_group AS new_group,
    (SELECT count(*) FROM $clean_records WHERE given_first_word = raw_name) AS n_records,
    (SELECT count(*) FROM $clean_registry WHERE given_first_word = raw_name) AS n_registry
FROM $scan_nickname_lookup a
FULL JOIN $draft_entries b USING (raw_name)
WHERE a.name_group IS DISTINCT FROM b.name_group
