SELECT CAST(month_start AS DATE) AS month_start, region_id, fuel_type,
       count(*) AS unit_count, sum(registered_capacity_mw) AS capacity_mw
FROM (
    SELECT *
    FROM reference_generators_scd2
    JOIN generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS calendar(month_start)
      ON effective_from <= month_start AND month_start < effective_to
    WHERE duid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY duid, month_start
        ORDER BY effective_from DESC, registered_capacity_mw DESC NULLS LAST, region_id DESC NULLS LAST,
                 fuel_type DESC NULLS LAST) = 1
)
GROUP BY ALL
