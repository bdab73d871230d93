SELECT t AS interval_datetime, * EXCLUDE (t, ingested_at) FROM demand
