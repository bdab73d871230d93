WITH grains (object_name, grain) AS (
    VALUES ('bronze.unit_dispatch_raw', 'duid,interval_datetime'),
           ('bronze.region_demand_raw', 'region_id,interval_datetime'),
           ('bronze.reference_generators_raw', 'duid'),
           ('silver.unit_dispatch_interval', 'duid,interval_datetime'),
           ('silver.region_demand_interval', 'region_id,interval_datetime'),
           ('silver.reference_generators_scd2', 'duid,effective_from'),
           ('silver.unit_dispatch_enriched_mv', 'duid,interval_datetime'),
           ('gold.region_price_summary_v', 'region_id'),
           ('gold.generation_mix_by_fuel_type_v', 'region_id,fuel_type_category'),
           ('gold.top_10_generators_by_dispatch_volume_v', 'duid')
), keyed (object_name, key) AS (
    SELECT 'bronze.unit_dispatch_raw', [duid, interval_datetime] FROM unit_dispatch_raw
    UNION ALL SELECT 'bronze.region_demand_raw', [region_id, interval_datetime] FROM region_demand_raw
    UNION ALL SELECT 'bronze.reference_generators_raw', [duid] FROM reference_generators_raw
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM reference_generators_raw)
    UNION ALL SELECT 'silver.unit_dispatch_interval', [duid, t::VARCHAR] FROM dispatch
    UNION ALL SELECT 'silver.region_demand_interval', [region_id, t::VARCHAR] FROM demand
    UNION ALL SELECT 'silver.reference_generators_scd2', [duid, effective_from::VARCHAR] FROM reference_generators_scd2
    UNION ALL SELECT 'silver.unit_dispatch_enriched_mv', [duid, t::VARCHAR] FROM enriched
    UNION ALL SELECT DISTINCT 'gold.region_price_summary_v', [region_id] FROM demand
    UNION ALL SELECT DISTINCT 'gold.generation_mix_by_fuel_type_v',
        [region_id, if(fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO'), 'RENEWABLES', fuel_type)] FROM dispatch
    UNION ALL SELECT 'gold.top_10_generators_by_dispatch_volume_v', [duid] FROM unit_energy
        QUALIFY row_number() OVER (
            ORDER BY total_dispatch_mwh DESC NULLS LAST, duid, region_id NULLS FIRST, station_name NULLS FIRST,
                     owner NULLS FIRST, fuel_type NULLS FIRST, registered_capacity_mw NULLS FIRST) <= 10
)
SELECT object_name, grain, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count, count(copies) AS key_count,
       count(*) FILTER (copies > 1) AS repeated_keys
FROM grains
LEFT JOIN (SELECT object_name, key, count(*) AS copies FROM keyed GROUP BY ALL) USING (object_name)
GROUP BY ALL
