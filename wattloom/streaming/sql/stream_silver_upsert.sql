SELECT t AS interval_datetime, * EXCLUDE (t) FROM demand
