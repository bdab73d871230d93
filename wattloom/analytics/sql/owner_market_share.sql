SELECT *, sum(if(owner IS NULL, 0, share_pct * share_pct)) OVER (PARTITION BY region_id) AS region_hhi
FROM (
    SELECT region_id, owner, count(DISTINCT duid) AS unit_count, sum(dispatch_mw) / 12 AS generation_mwh,
           100 * sum(dispatch_mw) / sum(sum(dispatch_mw)) OVER (PARTITION BY region_id) AS share_pct
    FROM enriched
    WHERE dispatch_mw > 0
    GROUP BY region_id, owner
)
