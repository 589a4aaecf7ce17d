SELECT
    record_id,
    sender,
    (row_number() OVER (senders ORDER BY sha256(record_id::VARCHAR)))::INT AS sample_no,
    name_first_middle, name_last, mob, yob, given, family, month, year,
    count(*) OVER senders / least(count(*) OVER senders, 20) AS weight
FROM $clean_records
WINDOW senders AS (PARTITION BY sender)
QUALIFY sample_no <= 20
