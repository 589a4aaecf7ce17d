WITH links AS (
    SELECT sender, try_cast(year AS INT) // 10 * 10 AS decade, registry_id
    FROM $clean_records
    JOIN $link_hashed_cascade USING (record_id)
)
SELECT
    ['sender_decade', 'sender', 'decade', 'total'][grouping(sender, decade) + 1] AS level,
    sender,
    decade,
    count(*) AS n_records,
    count(registry_id) AS n_linked,
    n_linked / n_records AS link_rate
FROM links
GROUP BY CUBE (sender, decade)
HAVING n_records > 0
