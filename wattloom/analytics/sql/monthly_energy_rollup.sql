SELECT CASE grouping(month_start, region_id, fuel_type_category)
            WHEN 0 THEN 'category' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       month_start, region_id, fuel_type_category,
       count(*) AS interval_count, count(DISTINCT duid) AS unit_count, sum(dispatch_mw) / 12 AS dispatch_mwh
FROM (
    SELECT *, CAST(date_trunc('month', t) AS DATE) AS month_start,
           if(fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO'), 'RENEWABLES', fuel_type) AS fuel_type_category
    FROM dispatch
)
GROUP BY ROLLUP (month_start, region_id, fuel_type_category)
HAVING count(*) > 0
