WITH shares AS (
    SELECT region_id, t,
           100 * sum(if(fuel_type IN ('WIND', 'SOLAR_UTILITY', 'HYDRO'), dispatch_mw, 0)) / sum(dispatch_mw)
               AS renewable
    FROM dispatch
    WHERE dispatch_mw > 0
    GROUP BY ALL
)
SELECT region_id, CAST(least(floor(round(renewable, 8) / 10) * 10, 90) AS INTEGER) AS share_band,
       count(*) AS interval_count, avg(rrp) AS avg_rrp,
       count(*) FILTER (rrp < 0) AS negative_count, count(*) FILTER (rrp >= 17500) AS cap_count
FROM shares
JOIN demand USING (region_id, t)
WHERE rrp IS NOT NULL
GROUP BY ALL
