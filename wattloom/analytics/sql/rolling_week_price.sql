SELECT region_id, t AS interval_datetime, count(rrp) OVER w AS priced_count,
       count(if(rrp >= 17500, 1, NULL)) OVER w AS cap_count,
       sum(rrp) OVER w AS cumulative_rrp, avg(rrp) OVER w AS avg_rrp, max(rrp) OVER w AS max_rrp
FROM demand
WINDOW w AS (PARTITION BY region_id ORDER BY epoch_us(t) RANGE BETWEEN 604800000000 - 1 PRECEDING AND CURRENT ROW)
