-- An open version ends at the first snapshot that does not confirm it.
SELECT duid, station_name, region_id, fuel_type, owner, registered_capacity_mw, effective_from,
       coalesce((
           SELECT CAST(min(o.ingestion_date) AS TIMESTAMP) FROM snapshot_order o
           WHERE v.is_open AND NOT EXISTS (
               SELECT 1 FROM listed_units s
               WHERE s.ingestion_date = o.ingestion_date AND s.duid = v.duid
                 AND s.attributes IS NOT DISTINCT FROM v.attributes)
       ), effective_to) AS effective_to
FROM stored_versions v
UNION ALL
SELECT * EXCLUDE (attributes, in_first_snapshot)
FROM snapshot_versions s
WHERE NOT (in_first_snapshot AND EXISTS (
    SELECT 1 FROM stored_versions v
    WHERE v.is_open AND v.duid = s.duid AND v.attributes IS NOT DISTINCT FROM s.attributes))
