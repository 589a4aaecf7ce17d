SELECT
    file_id,
    sender,
    delivered_at,
    first_value(file_id) OVER (PARTITION BY body ORDER BY delivered_at, file_id) AS first_file_id
FROM csv_deliveries
QUALIFY file_id <> first_file_id
