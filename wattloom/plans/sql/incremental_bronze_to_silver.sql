WITH earlier AS (
    SELECT * FROM timed_dispatch
    WHERE ingestion_date <= DATE '2025-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY duid, t
        ORDER BY ingested_at DESC, dispatch_mw DESC NULLS LAST, availability_mw DESC NULLS LAST,
                 region_id DESC NULLS LAST, fuel_type DESC NULLS LAST) = 1
)
SELECT d.t AS interval_datetime, d.* EXCLUDE (t, ingested_at),
       CASE WHEN e.duid IS NULL THEN 'insert'
            WHEN (d.region_id, d.dispatch_mw, d.availability_mw, d.fuel_type)
                 IS DISTINCT FROM (e.region_id, e.dispatch_mw, e.availability_mw, e.fuel_type) THEN 'update'
            ELSE 'unchanged' END AS change_type
FROM dispatch d
LEFT JOIN earlier e ON e.duid = d.duid AND e.t = d.t
WHERE EXISTS (
    SELECT 1 FROM timed_dispatch n WHERE n.ingestion_date > DATE '2025-01-01' AND n.duid = d.duid AND n.t = d.t)
