WITH votes AS (
    SELECT cluster_id, cluster_size, field, value
    FROM (FROM $clean_records JOIN $cluster_people USING (record_id))
    UNPIVOT (value FOR field IN (given, family, month, year))
    GROUP BY cluster_id, cluster_size, field, value
    QUALIFY row_number() OVER (
        PARTITION BY cluster_id, field
        ORDER BY value = '', count(*) DESC, max((received_at, record_id)) DESC
    ) = 1
)
SELECT
    cluster_id,
    max(value) FILTER (field = 'given') AS given,
    max(value) FILTER (field = 'family') AS family,
    max(value) FILTER (field = 'month') AS month,
    max(value) FILTER (field = 'year') AS year,
    given || family AS complete,
    cluster_size AS n_records
FROM votes
GROUP BY cluster_id, cluster_size
