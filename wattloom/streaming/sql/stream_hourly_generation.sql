SELECT date_trunc('hour', t) AS hour_start, region_id,
       if(fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO'), 'RENEWABLES', fuel_type) AS fuel_type_category,
       count(*) AS interval_count, sum(dispatch_mw) / 12 AS dispatch_mwh
FROM dispatch
GROUP BY ALL
