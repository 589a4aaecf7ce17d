WITH delivered AS (
    SELECT
        sender,
        count(*) FILTER (status = 'ok') AS n_accepted,
        count(*) FILTER (status <> 'ok') AS n_rejected
    FROM $validate_delivered_files
    JOIN csv_deliveries USING (file_id)
    GROUP BY sender
),
released AS (
    SELECT sender, count(*) AS n, bit_xor(('0x' || sha256(line)[:15])::BIGINT) AS checksum
    FROM $released_lines
    GROUP BY sender
)
SELECT delivered.*, coalesce(n, 0) AS n_records, coalesce(checksum, 0) AS checksum
FROM delivered
LEFT JOIN released ON delivered.sender IS NOT DISTINCT FROM released.sender
