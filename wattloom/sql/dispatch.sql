-- The latest row per unit and valid time.
SELECT t, CAST(t AS DATE) AS dispatch_date, duid, region_id, dispatch_mw, availability_mw, fuel_type, ingested_at
FROM timed_dispatch
WHERE t IS NOT NULL AND duid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY duid, t
    ORDER BY ingested_at DESC, dispatch_mw DESC NULLS LAST, availability_mw DESC NULLS LAST,
             region_id DESC NULLS LAST, fuel_type DESC NULLS LAST) = 1
