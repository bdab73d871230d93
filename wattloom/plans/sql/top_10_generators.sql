SELECT * EXCLUDE (duid, registered_capacity_mw, interval_count, max_possible_mwh)
         RENAME (station_name AS station, region_id AS region)
FROM unit_energy
QUALIFY row_number() OVER (
    ORDER BY total_dispatch_mwh DESC NULLS LAST, duid, region_id NULLS FIRST, station_name NULLS FIRST,
             owner NULLS FIRST, fuel_type NULLS FIRST, registered_capacity_mw NULLS FIRST) <= 10
