SELECT region_id, time_bucket(INTERVAL 30 MINUTE, t) AS period_start,
       count(*) AS interval_count, count(rrp) AS priced_count,
       first(rrp ORDER BY t) FILTER (rrp IS NOT NULL) AS open_rrp,
       last(rrp ORDER BY t) FILTER (rrp IS NOT NULL) AS close_rrp,
       min(rrp) AS min_rrp, max(rrp) AS max_rrp, avg(rrp) AS avg_rrp, avg(total_demand_mw) AS avg_demand_mw
FROM demand
GROUP BY ALL
