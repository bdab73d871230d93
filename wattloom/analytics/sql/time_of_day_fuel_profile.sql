SELECT region_id, fuel_type, CAST(hour(t) AS INTEGER) AS hour_of_day, count(*) AS interval_count,
       avg(power) AS avg_output_mw, min(power) AS min_output_mw, max(power) AS max_output_mw
FROM (
    SELECT region_id, fuel_type, t, sum(dispatch_mw) AS power FROM dispatch WHERE dispatch_mw IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
