SELECT *, coalesce(dispatch_mw > availability_mw, false) AS over_availability,
       coalesce(dispatch_mw > registered_capacity_mw, false) AS over_capacity
FROM (
    SELECT duid, t AS interval_datetime, dispatch_mw, availability_mw,
           max(registered_capacity_mw) FILTER (registered_capacity_mw > 0) AS registered_capacity_mw
    FROM enriched
    GROUP BY ALL
)
WHERE over_availability OR over_capacity
