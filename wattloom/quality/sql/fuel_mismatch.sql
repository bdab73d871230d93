SELECT duid, reported_fuel, fuel_type AS registered_fuel,
       count(*) AS interval_count, min(t) AS first_interval, max(t) AS last_interval,
       sum(dispatch_mw) / 12 AS dispatch_mwh
FROM enriched
WHERE matched AND reported_fuel IS DISTINCT FROM fuel_type
GROUP BY ALL
