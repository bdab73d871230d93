-- The stored history, with each version's attributes as one value.
SELECT *, effective_to = TIMESTAMP '9999-12-31' AS is_open,
       (station_name, fuel_type, region_id, registered_capacity_mw, owner) AS attributes
FROM reference_generators_scd2
