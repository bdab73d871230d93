SELECT u.*, min(r.duid) AS suggested_duid, count(DISTINCT r.duid) AS candidate_count
FROM (
    SELECT duid, count(*) AS interval_count, min(t) AS first_interval, max(t) AS last_interval,
           sum(dispatch_mw) / 12 AS dispatch_mwh
    FROM dispatch d
    WHERE NOT EXISTS (SELECT 1 FROM reference_generators_scd2 v WHERE v.duid = d.duid)
    GROUP BY duid
) u
JOIN reference_generators_scd2 r ON upper(trim(r.duid, ' ')) = upper(trim(u.duid, ' '))
GROUP BY ALL
