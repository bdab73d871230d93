-- Energy and capacity factor per unit and set of attributes. Decimals make halves round up.
SELECT *, CASE WHEN max_possible_mwh > 0
               THEN CAST(round(CAST(100 * total_dispatch_mwh / max_possible_mwh AS DECIMAL(30, 10)), 2) AS DOUBLE)
          END AS capacity_factor_pct
FROM (
    SELECT duid, station_name, owner, fuel_type, region_id, registered_capacity_mw, count(*) AS interval_count,
           CAST(round(CAST(sum(dispatch_mw) / 12 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS total_dispatch_mwh,
           registered_capacity_mw * count(*) / 12 AS max_possible_mwh
    FROM enriched
    GROUP BY 1, 2, 3, 4, 5, 6
)
