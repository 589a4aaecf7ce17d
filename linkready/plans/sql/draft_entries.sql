-- The entries of the proposed lookup.
WITH nicknames AS (FROM nickname_drafts)
FROM $scan_nickname_lookup
