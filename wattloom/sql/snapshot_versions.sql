-- A version starts where the previous snapshot has no equal row, and ends at the first later one that has none.
SELECT s.duid, s.station_name, s.region_id, s.fuel_type, s.owner, s.registered_capacity_mw,
       s.snapshot_time AS effective_from,
       CAST(coalesce((
           SELECT min(later.ingestion_date) FROM snapshot_order later
           WHERE later.ingestion_date > s.ingestion_date AND NOT EXISTS (
               SELECT 1 FROM listed_units same
               WHERE same.ingestion_date = later.ingestion_date AND same.duid = s.duid
                 AND same.attributes IS NOT DISTINCT FROM s.attributes)
       ), DATE '9999-12-31') AS TIMESTAMP) AS effective_to,
       s.attributes, o.previous_date IS NULL AS in_first_snapshot
FROM listed_units s
JOIN snapshot_order o USING (ingestion_date)
WHERE NOT EXISTS (
    SELECT 1 FROM listed_units p
    WHERE p.ingestion_date = o.previous_date AND p.duid = s.duid AND p.attributes IS NOT DISTINCT FROM s.attributes)
