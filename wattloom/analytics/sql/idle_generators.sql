SELECT v.duid, v.registered_capacity_mw, last_generation, d.duid IS NOT NULL AS ever_reported
FROM (
    SELECT duid, max(registered_capacity_mw) AS registered_capacity_mw
    FROM reference_generators_scd2
    WHERE duid IS NOT NULL AND effective_to = TIMESTAMP '9999-12-31'
    GROUP BY ALL
) v
LEFT JOIN (
    SELECT duid, max(t) FILTER (dispatch_mw > 0 AND t < TIMESTAMP '2025-01-05') AS last_generation
    FROM dispatch
    GROUP BY ALL
) d ON d.duid = v.duid
WHERE last_generation IS NULL OR last_generation < TIMESTAMP '2025-01-05' - INTERVAL 168 HOUR
