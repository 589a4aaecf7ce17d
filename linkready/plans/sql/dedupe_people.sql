SELECT
    min(record_id) AS record_id,
    complete, month, year,
    count(*) AS n_records,
    count(DISTINCT sender) AS n_senders
FROM $clean_records records
GROUP BY complete, month, year, if(usable, NULL, records.record_id)
