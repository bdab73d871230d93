SELECT *, 100 * curtailed_mwh / available_mwh AS curtailed_pct
FROM (
    SELECT region_id, fuel_type, u.dispatch_date, sum(availability_mw) / 12 AS available_mwh,
           sum(greatest(availability_mw - dispatch_mw, 0)) / 12 AS curtailed_mwh,
           sum(if(rrp < 0, greatest(availability_mw - dispatch_mw, 0), 0)) / 12 AS curtailed_at_negative_price_mwh
    FROM dispatch u
    LEFT JOIN demand USING (region_id, t)
    WHERE fuel_type IN ('WIND', 'SOLAR_UTILITY') AND availability_mw > 0 AND dispatch_mw IS NOT NULL
    GROUP BY ALL
)
