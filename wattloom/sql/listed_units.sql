-- One row per snapshot and unit, with the snapshot's time and the unit's attributes as one value.
SELECT *, CAST(ingestion_date AS TIMESTAMP) AS snapshot_time,
       (station_name, fuel_type, region_id, registered_capacity_mw, owner) AS attributes
FROM reference_generators_raw
WHERE duid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, duid
    ORDER BY station_name DESC NULLS LAST, fuel_type DESC NULLS LAST, region_id DESC NULLS LAST,
             registered_capacity_mw DESC NULLS LAST, owner DESC NULLS LAST) = 1
