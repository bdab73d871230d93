SELECT duid, u.dispatch_date, count(*) AS interval_count, count(*) - count(rrp) AS unpriced_count,
       sum(dispatch_mw / 12) AS dispatch_mwh, sum(dispatch_mw / 12 * rrp) AS revenue
FROM dispatch u
LEFT JOIN demand USING (region_id, t)
GROUP BY ALL
