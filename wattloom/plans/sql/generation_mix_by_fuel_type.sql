SELECT region_id, fuel_type_category,
       CAST(round(CAST(100 * power / nullif(sum(power) OVER regional, 0) AS DECIMAL(30, 10)), 2) AS DOUBLE)
           AS percentage_of_total_regional_dispatch
FROM (
    SELECT region_id, if(fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO'), 'RENEWABLES', fuel_type)
        AS fuel_type_category,
           sum(dispatch_mw) AS power
    FROM dispatch
    GROUP BY ALL
)
WINDOW regional AS (PARTITION BY region_id)
