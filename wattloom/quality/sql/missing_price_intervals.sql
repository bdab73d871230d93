SELECT region_id, t + INTERVAL 5 MINUTE AS gap_start, later - INTERVAL 5 MINUTE AS gap_end,
       date_diff('minute', t, later) // 5 - 1 AS missing_intervals
FROM (
    SELECT region_id, t, lead(t) OVER (PARTITION BY region_id ORDER BY t) AS later
    FROM timed_demand
    WHERE region_id IS NOT NULL AND minute(t) % 5 = 0 AND second(t) = 0
)
WHERE later > t + INTERVAL 5 MINUTE
