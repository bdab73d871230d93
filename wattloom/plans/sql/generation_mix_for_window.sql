SELECT *, sum(total_dispatch_mw) OVER regional AS region_total_dispatch_mw,
       CAST(round(CAST(100 * total_dispatch_mw / nullif(region_total_dispatch_mw, 0) AS DECIMAL(30, 10)), 2) AS DOUBLE)
           AS percentage_of_total_regional_dispatch
FROM (
    SELECT region_id, if(fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO'), 'RENEWABLES', fuel_type)
        AS fuel_type_category,
           sum(dispatch_mw) AS total_dispatch_mw
    FROM enriched
    WHERE dispatch_date BETWEEN DATE '2024-12-28' AND DATE '2025-01-03'
    GROUP BY ALL
)
WINDOW regional AS (PARTITION BY region_id)
