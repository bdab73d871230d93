SELECT region_id, count(*) AS sample_count,
       if(count(DISTINCT total_demand_mw) > 1, regr_slope(rrp, total_demand_mw), NULL) AS slope,
       if(count(DISTINCT total_demand_mw) > 1, regr_intercept(rrp, total_demand_mw), NULL) AS intercept,
       if(count(DISTINCT total_demand_mw) > 1 AND count(DISTINCT rrp) > 1, corr(rrp, total_demand_mw) ** 2, NULL)
           AS r_squared
FROM demand
WHERE total_demand_mw IS NOT NULL AND rrp < 17500
GROUP BY region_id
