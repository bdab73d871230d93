SELECT *, CASE WHEN region_avg_rrp > 0 THEN capture_price / region_avg_rrp END AS capture_ratio
FROM (
    SELECT region_id, fuel_type, sum(dispatch_mw) / 12 AS generation_mwh,
           sum(dispatch_mw * rrp) / sum(dispatch_mw) AS capture_price
    FROM dispatch
    JOIN demand USING (region_id, t)
    WHERE dispatch_mw > 0 AND rrp IS NOT NULL
    GROUP BY ALL
)
JOIN (SELECT region_id, avg(rrp) AS region_avg_rrp FROM demand GROUP BY ALL) USING (region_id)
