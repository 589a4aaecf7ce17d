SELECT record_id, a.given_first_word, a.given_nickname AS old_nickname, b.given_nickname
FROM $clean_records a
JOIN (WITH nicknames AS (FROM nickname_drafts) FROM $clean_records) b USING (record_id)
WHERE a.given_nickname <> b.given_nickname
