WITH dispatch_left AS (
    SELECT *, CAST(t AS DATE) AS dispatch_date
    FROM timed_dispatch
    WHERE t IS NOT NULL AND duid IS NOT NULL AND ingestion_date NOT IN (DATE '2024-12-30', DATE '2025-01-05')
    QUALIFY row_number() OVER (PARTITION BY duid, t ORDER BY ingested_at DESC, dispatch_mw DESC NULLS LAST) = 1
), demand_left AS (
    SELECT *, CAST(t AS DATE) AS dispatch_date
    FROM timed_demand
    WHERE t IS NOT NULL AND region_id IS NOT NULL AND ingestion_date NOT IN (DATE '2024-12-30', DATE '2025-01-05')
    QUALIFY row_number() OVER (PARTITION BY region_id, t ORDER BY ingested_at DESC, rrp DESC NULLS LAST) = 1
), held (object_name, dispatch_date, is_after, measure) AS (
    SELECT 'silver.unit_dispatch_interval', dispatch_date, false, dispatch_mw FROM dispatch
    UNION ALL SELECT 'silver.region_demand_interval', dispatch_date, false, rrp FROM demand
    UNION ALL SELECT 'silver.unit_dispatch_enriched_mv', dispatch_date, false, dispatch_mw FROM enriched
    UNION ALL SELECT 'silver.unit_dispatch_interval', dispatch_date, true, dispatch_mw FROM dispatch_left
    UNION ALL SELECT 'silver.region_demand_interval', dispatch_date, true, rrp FROM demand_left
    UNION ALL SELECT 'silver.unit_dispatch_enriched_mv', dispatch_date, true, dispatch_mw
    FROM dispatch_left d
    LEFT JOIN reference_generators_scd2 v ON v.duid = d.duid AND v.effective_from <= d.t AND d.t < v.effective_to
)
SELECT object_name, dispatch_date,
       count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
       sum(measure) FILTER (NOT is_after) AS sum_before, sum(measure) FILTER (is_after) AS sum_after
FROM held
GROUP BY ALL
