WITH readings AS (
    SELECT region_id, t, total_demand_mw AS load, lead(t) OVER w AS next_t, lead(total_demand_mw) OVER w AS next_load
    FROM demand
    WHERE total_demand_mw IS NOT NULL
    WINDOW w AS (PARTITION BY region_id ORDER BY t)
), grid AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, t) + to_minutes(unnest(range(0, 65, 5))) AS g FROM readings
)
SELECT region_id, g AS interval_datetime,
       if(g = t, load, load + (next_load - load) * epoch(g - t) / epoch(next_t - t)) AS total_demand_mw,
       g <> t AS is_estimated
FROM grid
WHERE g = t OR (t < g AND g < next_t AND next_t - t <= INTERVAL 60 MINUTE)
