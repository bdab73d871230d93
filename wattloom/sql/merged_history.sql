-- The stored history after merging the earliest snapshot.
WITH earliest AS (
    SELECT * FROM listed_units WHERE ingestion_date = (SELECT min(ingestion_date) FROM reference_generators_raw)
)
SELECT duid, station_name, region_id, fuel_type, owner, registered_capacity_mw, effective_from,
       CASE WHEN is_open AND NOT EXISTS (
                SELECT 1 FROM earliest s WHERE s.duid = v.duid AND s.attributes IS NOT DISTINCT FROM v.attributes)
            THEN coalesce((SELECT min(snapshot_time) FROM earliest), effective_to)
            ELSE effective_to END AS effective_to
FROM stored_versions v
UNION ALL
SELECT duid, station_name, region_id, fuel_type, owner, registered_capacity_mw, snapshot_time, TIMESTAMP '9999-12-31'
FROM earliest s
WHERE NOT EXISTS (
    SELECT 1 FROM stored_versions v
    WHERE v.is_open AND s.duid = v.duid AND s.attributes IS NOT DISTINCT FROM v.attributes)
