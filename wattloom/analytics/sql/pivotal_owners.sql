WITH offers AS (
    SELECT d.t, d.region_id, d.availability_mw, v.owner
    FROM dispatch d
    LEFT JOIN reference_generators_scd2 v ON v.duid = d.duid AND v.effective_from <= d.t AND d.t < v.effective_to
    WHERE d.availability_mw > 0
    QUALIFY row_number() OVER (
        PARTITION BY d.duid, d.t
        ORDER BY v.effective_from DESC, v.registered_capacity_mw DESC NULLS LAST, v.region_id DESC NULLS LAST,
                 v.fuel_type DESC NULLS LAST, v.station_name DESC NULLS LAST, v.owner DESC NULLS LAST) = 1
), residuals AS (
    SELECT o.t, o.region_id, o.owner,
           CAST(round(CAST(coalesce(sum(others.availability_mw), 0) AS DECIMAL(30, 10)), 5) AS DOUBLE) AS residual
    FROM (SELECT DISTINCT t, region_id, owner FROM offers WHERE owner IS NOT NULL) o
    LEFT JOIN offers others
        ON others.t = o.t AND others.region_id = o.region_id AND others.owner IS DISTINCT FROM o.owner
    GROUP BY ALL
)
SELECT region_id, owner, count(*) AS offered_intervals,
       count(*) FILTER (residual < total_demand_mw) AS pivotal_intervals,
       count(*) FILTER (residual < total_demand_mw AND rrp >= 17500) AS pivotal_cap_intervals,
       min(residual / total_demand_mw) AS min_residual_supply_index
FROM residuals
JOIN demand USING (t, region_id)
WHERE total_demand_mw > 0
GROUP BY ALL
