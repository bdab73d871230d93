-- Each kept dispatch row with every version valid at its time, or with nulls.
SELECT d.* RENAME (fuel_type AS reported_fuel),
       v.station_name, v.fuel_type, v.owner, v.registered_capacity_mw, v.duid IS NOT NULL AS matched
FROM dispatch d
LEFT JOIN reference_generators_scd2 v ON v.duid = d.duid AND v.effective_from <= d.t AND d.t < v.effective_to
