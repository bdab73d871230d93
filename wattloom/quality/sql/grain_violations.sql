SELECT * FROM (
    SELECT 'unit_dispatch_raw' AS table_name, duid AS entity_id, t AS grain_time, count(*) AS row_count,
           count(DISTINCT (region_id, dispatch_mw, availability_mw, fuel_type)) AS variant_count
    FROM timed_dispatch GROUP BY 2, 3
    UNION ALL
    SELECT 'region_demand_raw', region_id, t, count(*), count(DISTINCT (rrp, total_demand_mw, scheduled_generation_mw))
    FROM timed_demand GROUP BY 2, 3
    UNION ALL
    SELECT 'reference_generators_raw', duid, CAST(ingestion_date AS TIMESTAMP), count(*),
           count(DISTINCT (station_name, fuel_type, region_id, registered_capacity_mw, owner))
    FROM reference_generators_raw GROUP BY 2, 3
    UNION ALL
    SELECT 'reference_generators_scd2', duid, effective_from, count(*),
           count(DISTINCT (station_name, fuel_type, region_id, registered_capacity_mw, owner, effective_to))
    FROM reference_generators_scd2 GROUP BY 2, 3
)
WHERE entity_id IS NOT NULL AND grain_time IS NOT NULL AND row_count > 1
