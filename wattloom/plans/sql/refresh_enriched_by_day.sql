SELECT d.dispatch_date, v.owner, count(*) AS row_count, sum(d.dispatch_mw) AS sum_dispatch_mw,
       sum(v.registered_capacity_mw) AS sum_registered_capacity_mw
FROM dispatch d
LEFT JOIN merged_history v ON v.duid = d.duid AND v.effective_from <= d.t AND d.t < v.effective_to
GROUP BY ALL
