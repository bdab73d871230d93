WITH latest AS (
    SELECT * FROM reference_generators_raw
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM reference_generators_raw)
), joined AS (
    SELECT d.duid, d.region_id, g.station_name, g.owner, g.fuel_type, g.registered_capacity_mw
    FROM dispatch d
    LEFT JOIN latest g
      ON g.duid = CASE WHEN d.t >= TIMESTAMP '2024-01-01' AND d.t < TIMESTAMP '9999-12-31' THEN d.duid END
), categories AS (
    SELECT DISTINCT region_id, if(fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO'), 'RENEWABLES', fuel_type)
    FROM dispatch
)
SELECT 'bronze.region_demand_raw' AS object_name, count(*) AS row_count FROM region_demand_raw
UNION ALL SELECT 'bronze.unit_dispatch_raw', count(*) FROM unit_dispatch_raw
UNION ALL SELECT 'bronze.reference_generators_raw', count(*) FROM latest
UNION ALL SELECT 'silver.reference_generators_scd2', count(*) FROM latest
UNION ALL SELECT 'silver.region_demand_interval', count(*) FROM demand
UNION ALL SELECT 'silver.unit_dispatch_interval', count(*) FROM dispatch
UNION ALL SELECT 'silver.unit_dispatch_enriched_mv', count(*) FROM joined
UNION ALL SELECT 'gold.region_price_summary_v', count(DISTINCT region_id) FROM demand
UNION ALL SELECT 'gold.generation_mix_by_fuel_type_v', count(*) FROM categories
UNION ALL SELECT 'gold.top_10_generators_by_dispatch_volume_v', least(count(*), 10) FROM (SELECT DISTINCT * FROM joined)
