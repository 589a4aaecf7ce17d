-- Every id spreads to all higher ids that it can reach through a shared identity or sender's id.
WITH RECURSIVE records AS (FROM $clean_records),
memberships AS (
    SELECT
        record_id,
        unnest([
            if(usable, [complete, month, year], NULL),
            if(sender <> '' AND person_ref <> '', [sender, person_ref], NULL)
        ]) AS shared
    FROM records
),
reach AS (
    SELECT record_id AS origin, record_id FROM records
    UNION
    SELECT origin, record_id
    FROM (SELECT DISTINCT origin, shared FROM reach JOIN memberships USING (record_id))
    JOIN memberships USING (shared)
    WHERE origin < record_id
)
SELECT
    record_id,
    min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY record_id
