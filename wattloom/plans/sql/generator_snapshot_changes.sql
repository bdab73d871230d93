WITH earlier AS (
    SELECT s.*, o.next_date FROM listed_units s JOIN snapshot_order o USING (ingestion_date)
    WHERE o.next_date IS NOT NULL
), later AS (
    SELECT s.* FROM listed_units s JOIN snapshot_order o USING (ingestion_date) WHERE o.previous_date IS NOT NULL
)
SELECT coalesce(b.ingestion_date, a.next_date) AS snapshot_date, coalesce(a.duid, b.duid) AS duid,
       CASE WHEN a.duid IS NULL THEN 'insert' WHEN b.duid IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN a.duid = b.duid THEN concat_ws(',',
           if(a.station_name IS DISTINCT FROM b.station_name, 'station_name', NULL),
           if(a.fuel_type IS DISTINCT FROM b.fuel_type, 'fuel_type', NULL),
           if(a.region_id IS DISTINCT FROM b.region_id, 'region_id', NULL),
           if(a.registered_capacity_mw IS DISTINCT FROM b.registered_capacity_mw, 'registered_capacity_mw', NULL),
           if(a.owner IS DISTINCT FROM b.owner, 'owner', NULL)) END AS changed_columns
FROM earlier a
FULL JOIN later b ON a.duid = b.duid AND a.next_date = b.ingestion_date
WHERE a.duid IS NULL OR b.duid IS NULL OR a.attributes IS DISTINCT FROM b.attributes
