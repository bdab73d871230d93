-- The latest row per region and valid time.
SELECT t, CAST(t AS DATE) AS dispatch_date, region_id, rrp, total_demand_mw, scheduled_generation_mw, ingested_at
FROM timed_demand
WHERE t IS NOT NULL AND region_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region_id, t
    ORDER BY ingested_at DESC, rrp DESC NULLS LAST, total_demand_mw DESC NULLS LAST,
             scheduled_generation_mw DESC NULLS LAST) = 1
