WITH margins AS (
    SELECT *, round(available_mw - total_demand_mw, 5) AS reserve_mw
    FROM (SELECT region_id, t, sum(availability_mw) AS available_mw FROM dispatch GROUP BY ALL)
    JOIN demand USING (region_id, t)
    WHERE available_mw IS NOT NULL AND total_demand_mw IS NOT NULL
)
SELECT region_id, dispatch_date, t AS tightest_interval, available_mw, total_demand_mw, reserve_mw, rrp,
       count(if(reserve_mw < 0, 1, NULL)) OVER (PARTITION BY region_id, dispatch_date) AS shortfall_intervals
FROM margins
QUALIFY row_number() OVER (PARTITION BY region_id, dispatch_date ORDER BY reserve_mw, t) = 1
