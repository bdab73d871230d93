WITH known AS (
    SELECT d.duid, d.t, d.ingestion_date, r.dispatch_mw
    FROM (SELECT DISTINCT duid, t, ingestion_date FROM timed_dispatch) d
    JOIN timed_dispatch r ON r.duid = d.duid AND r.t = d.t AND r.ingestion_date <= d.ingestion_date
    QUALIFY row_number() OVER (
        PARTITION BY d.duid, d.t, d.ingestion_date ORDER BY r.ingested_at DESC, r.dispatch_mw DESC NULLS LAST) = 1
), resent AS (
    SELECT *, lag(dispatch_mw) OVER deliveries AS before_mw
    FROM known
    WINDOW deliveries AS (PARTITION BY duid, t ORDER BY ingestion_date)
    QUALIFY row_number() OVER deliveries > 1
)
SELECT ingestion_date, CAST(t AS DATE) AS dispatch_date, count(*) AS resent_intervals,
       count(*) FILTER (dispatch_mw IS DISTINCT FROM before_mw) AS corrected_intervals,
       sum(coalesce(dispatch_mw, 0) - coalesce(before_mw, 0)) / 12 AS net_change_mwh,
       sum(abs(coalesce(dispatch_mw, 0) - coalesce(before_mw, 0))) / 12 AS gross_change_mwh
FROM resent
GROUP BY ALL
