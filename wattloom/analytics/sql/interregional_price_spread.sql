SELECT t AS interval_datetime, count(*) AS region_count, min(rrp) AS min_rrp, max(rrp) AS max_rrp,
       first(region_id ORDER BY rrp, region_id) AS cheapest_region,
       first(region_id ORDER BY rrp DESC, region_id) AS dearest_region,
       max(rrp) - min(rrp) AS spread,
       count(*) FILTER (rrp >= 17500) AS regions_at_cap, count(*) FILTER (rrp < 0) AS regions_negative
FROM demand
WHERE rrp IS NOT NULL
GROUP BY t
