"""Named queries and the reference SQL used to validate them."""

from wattloom.cli import discover_queries
from wattloom.sql import statement

# Streaming queries whose final output must match a batch query.
BATCH_EQUIVALENTS = {
    "stream_enriched": "dispatch_enriched",
    "stream_region_price_summary": "region_price_summary",
}

# Approximations, ML models and first-arrival deduplication have no single correct result, so they are tested separately.
APPROXIMATE_QUERIES = [
    "approx_active_units",
    "approx_loading_quantiles",
    "approx_price_quantiles",
    "demand_forecast",
    "dispatch_anomaly_detection",
    "negative_price_classifier",
    "stream_dedupe",
    "unit_profile_clusters",
]

QUERIES = discover_queries()


def get_reference_sql(query_name: str) -> str:
    query_name = BATCH_EQUIVALENTS.get(query_name, query_name)
    return statement(
        QUERIES[query_name].__module__.removesuffix(".queries"), query_name
    )
