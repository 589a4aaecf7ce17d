-- Every record of an accepted file as its line in a hashed release.
SELECT
    sender,
    file_id || ',' || record_no || ',' || array_to_string(
        [
            if(value = '', '', sha256('example-salt|' || value))
            FOR value IN [
                complete, family, given, given_all_but_final, given_all_but_first,
                given_final_initial, given_final_word, given_first_word, given_middle_initial,
                given_nickname, month, year
            ]
        ],
        ','
    ) AS line
FROM $clean_delivered_records
JOIN csv_deliveries USING (file_id)
