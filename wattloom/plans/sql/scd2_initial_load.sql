SELECT duid, station_name, region_id, fuel_type, owner, registered_capacity_mw,
       TIMESTAMP '2024-01-01' AS effective_from, TIMESTAMP '9999-12-31' AS effective_to
FROM reference_generators_raw
WHERE ingestion_date = (SELECT min(ingestion_date) FROM reference_generators_raw)
