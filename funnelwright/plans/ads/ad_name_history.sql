WITH sightings AS (
    SELECT 'campaign' AS entity, campaign_id AS entity_id, normal_name, snapshot_date FROM campaign_rows
    UNION
    SELECT 'ad_group', ad_group_id, normal_name, snapshot_date FROM ad_group_rows
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY entity, entity_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY entity, entity_id, normal_name ORDER BY snapshot_date) AS run
    FROM sightings
    WHERE normal_name IS NOT NULL
)
SELECT entity, entity_id, (row_number() OVER history)::INT AS version_no, normal_name AS entity_name,
    min(snapshot_date) AS valid_from, lead(min(snapshot_date)) OVER history AS valid_until, count(*) AS snapshots
FROM runs
GROUP BY entity, entity_id, normal_name, run
WINDOW history AS (PARTITION BY entity, entity_id ORDER BY min(snapshot_date))
