SELECT region_id, dispatch_date, count(*) AS interval_count, avg(rrp) AS avg_rrp,
       sum(rrp * total_demand_mw) / nullif(sum(total_demand_mw) FILTER (rrp IS NOT NULL), 0) AS demand_weighted_rrp,
       sum(total_demand_mw) / 12 AS demand_mwh, max(total_demand_mw) AS peak_demand_mw,
       first(t ORDER BY total_demand_mw DESC, t) FILTER (total_demand_mw IS NOT NULL) AS peak_interval
FROM demand
GROUP BY ALL
