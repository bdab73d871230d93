WITH sides AS (
    SELECT region_id, CAST(t AS DATE) AS dispatch_date, units, scheduled_generation_mw AS scheduled
    FROM (SELECT region_id, t, sum(dispatch_mw) AS units FROM dispatch WHERE region_id IS NOT NULL GROUP BY ALL)
    FULL JOIN demand USING (region_id, t)
    WHERE units IS NOT NULL OR scheduled_generation_mw IS NOT NULL
)
SELECT region_id, dispatch_date, count(units + scheduled) AS compared_intervals,
       count(*) FILTER (scheduled IS NULL) AS units_only_intervals,
       count(*) FILTER (units IS NULL) AS region_only_intervals,
       count(*) FILTER (round(abs(units - scheduled), 8) > 1) AS mismatch_intervals,
       sum(units) FILTER (scheduled IS NOT NULL) / 12 AS unit_mwh,
       sum(scheduled) FILTER (units IS NOT NULL) / 12 AS scheduled_mwh
FROM sides
GROUP BY ALL
