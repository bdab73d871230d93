WITH hits AS (
    SELECT region_id, t, max(rrp) AS rrp,
           if(t - lag(t) OVER (PARTITION BY region_id ORDER BY t) <= INTERVAL 30 MINUTE, 0, 1) AS starts
    FROM timed_demand
    WHERE region_id IS NOT NULL AND t IS NOT NULL AND rrp >= 17500
    GROUP BY region_id, t
)
SELECT region_id, min(t) AS first_interval, max(t) AS last_interval, count(*) AS hit_count, max(rrp) AS max_rrp
FROM (SELECT *, sum(starts) OVER (PARTITION BY region_id ORDER BY t) AS incident FROM hits)
GROUP BY region_id, incident
