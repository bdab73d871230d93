WITH RECURSIVE listed AS (
    SELECT DISTINCT duid, station_name FROM reference_generators_scd2 WHERE duid IS NOT NULL
), reachable(duid, other) AS (
    SELECT duid, duid FROM listed
    UNION
    SELECT r.duid, b.duid FROM reachable r JOIN listed a ON a.duid = r.other JOIN listed b USING (station_name)
)
SELECT r.duid, min(r.other) AS site_id, count(DISTINCT r.other) AS site_unit_count,
       count(DISTINCT l.station_name) AS site_name_count
FROM reachable r
JOIN listed l ON l.duid = r.other
GROUP BY r.duid
