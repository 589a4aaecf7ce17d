-- One entry per alias, taken from its last line.
SELECT coalesce(raw_name, '') AS raw_name, arg_max(coalesce(name_group, ''), line_no) AS name_group
FROM nicknames
GROUP BY 1
