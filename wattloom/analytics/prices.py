"""Regional price analytics. Unless stated otherwise, ``demand`` is the silver table: one row per region and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.market import PRICE_CAP, classify_price_event, sum_mwh
from wattloom.functions.times import INTERVAL_SECONDS, date_array, period_start
from wattloom.operators.conform import build_measure_history
from wattloom.operators.quantiles import exceedance_curve, approx_percentiles
from wattloom.operators.runs import find_runs
from wattloom.operators.trailing import aggregate_trailing_days, with_lookback
from wattloom.plans.gold import PRICE_AGGREGATES, price_statistics, price_totals
from wattloom.schemas import DEMAND
from wattloom.sources.tables import distinct_dates


def daily_price_and_demand(demand: DataFrame) -> DataFrame:
    """Return the time-weighted and demand-weighted price, energy and earliest demand peak per region and day."""
    price = F.col("rrp")
    demand_mw = F.col("total_demand_mw")
    peak_sort_key = F.when(
        demand_mw.isNotNull(), F.struct(-demand_mw, "interval_datetime")
    )
    return demand.groupBy("region_id", "dispatch_date").agg(
        F.count("*").alias("interval_count"),
        F.avg(price).alias("avg_rrp"),
        F.try_divide(
            F.sum(price * demand_mw), F.sum(F.when(price.isNotNull(), demand_mw))
        ).alias("demand_weighted_rrp"),
        sum_mwh(demand_mw).alias("demand_mwh"),
        F.max(demand_mw).alias("peak_demand_mw"),
        F.min(peak_sort_key)["interval_datetime"].alias("peak_interval"),
    )


def period_prices(demand: DataFrame, minutes: int = 30) -> DataFrame:
    """Return the open, high, low, close (OHLC) and mean price, and the mean demand, per region and period."""
    price_timestamp = F.when(F.col("rrp").isNotNull(), F.col("interval_datetime"))
    return demand.groupBy(
        "region_id",
        period_start("interval_datetime", minutes * 60).alias("period_start"),
    ).agg(
        F.count("*").alias("interval_count"),
        F.count("rrp").alias("priced_count"),
        F.min_by("rrp", price_timestamp).alias("open_rrp"),
        F.max_by("rrp", price_timestamp).alias("close_rrp"),
        F.min("rrp").alias("min_rrp"),
        F.max("rrp").alias("max_rrp"),
        F.avg("rrp").alias("avg_rrp"),
        F.avg("total_demand_mw").alias("avg_demand_mw"),
    )


def price_event_episodes(demand: DataFrame, price_cap: float = PRICE_CAP) -> DataFrame:
    """Find runs of consecutive intervals in which a region's price stayed at the cap or stayed negative."""
    aggregates = {
        "min_rrp": (F.min, "rrp"),
        "max_rrp": (F.max, "rrp"),
        "price_sum": (F.sum, "rrp"),
    }
    episodes = find_runs(
        demand, "region_id", classify_price_event(F.col("rrp"), price_cap), **aggregates
    )
    episodes = episodes.withColumn(
        "avg_rrp", F.col("price_sum") / F.col("interval_count")
    )
    return episodes.withColumnRenamed("state", "event_type").drop("price_sum")


def rolling_price(
    demand: DataFrame, days: int = 7, price_cap: float = PRICE_CAP
) -> DataFrame:
    """Return the cumulative, mean and maximum price over the trailing ``days``, per region and interval."""
    price = F.col("rrp")
    rolling_stats = aggregate_trailing_days(
        demand,
        "region_id",
        days,
        priced_count=(F.sum, price.isNotNull().cast("long")),
        cap_count=(F.sum, (price >= price_cap).eqNullSafe(True).cast("long")),
        cumulative_rrp=(F.sum, price),
        max_rrp=(F.max, price),
    )
    avg_price = F.try_divide("cumulative_rrp", "priced_count").alias("avg_rrp")
    return rolling_stats.select(
        *DEMAND.grain,
        "priced_count",
        "cap_count",
        "cumulative_rrp",
        avg_price,
        "max_rrp",
    )


def price_duration_curve(demand: DataFrame) -> DataFrame:
    """Return the exact price that each region reaches or exceeds in 1 to 100 percent of its priced intervals."""
    curve = exceedance_curve(demand, "region_id", "rrp", band_width=1.0)
    return curve.withColumnsRenamed({"pct": "pct_of_time", "total": "priced_count"})


def approx_price_quantiles(
    demand: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate price percentiles per region and market-wide (null region), within 0.5% rank error."""
    prices = demand.filter(F.col("rrp").isNotNull())
    quantiles = approx_percentiles(
        prices.rollup("region_id"), "rrp", percentiles, rank_error=0.005
    )
    return quantiles.select(
        "region_id",
        "pct",
        F.col("total").alias("priced_count"),
        F.col("estimate").alias("approx_rrp"),
    )


def interregional_price_spread(
    demand: DataFrame, price_cap: float = PRICE_CAP
) -> DataFrame:
    """Return the lowest- and highest-priced regions and the spread between them for each interval."""
    price = F.col("rrp")
    return (
        demand.filter(price.isNotNull())
        .groupBy("interval_datetime")
        .agg(
            F.count("*").alias("region_count"),
            F.min(price).alias("min_rrp"),
            F.max(price).alias("max_rrp"),
            F.min(F.struct(price, "region_id"))["region_id"].alias("cheapest_region"),
            F.min(F.struct(-price, "region_id"))["region_id"].alias("dearest_region"),
            (F.max(price) - F.min(price)).alias("spread"),
            F.count_if(price >= price_cap).alias("regions_at_cap"),
            F.count_if(price < 0).alias("regions_negative"),
        )
    )


def price_summary_restatements(
    bronze_demand: DataFrame, price_cap: float = PRICE_CAP
) -> DataFrame:
    """Compute the price summary as of each ingestion date in a single pass over bronze.

    Each price is valid from its ingestion date until a later load of the same interval supersedes it.
    Prices are aggregated per validity range, and only those totals are exploded across the dates in the range.
    """
    ingestion_dates = date_array(distinct_dates(bronze_demand, "ingestion_date"))
    price_history = build_measure_history(bronze_demand, DEMAND)
    # Take running totals over ranges with the same end date, so each as-of date needs only one row per end date.
    cumulative_window = Window.partitionBy("region_id", "known_until").orderBy(
        "known_from"
    )
    totals = price_totals(
        price_history, "known_from", "known_until", price_cap=price_cap
    ).select(
        "region_id",
        "known_from",
        F.coalesce(F.lead("known_from").over(cumulative_window), "known_until").alias(
            "until"
        ),
        *(
            agg_func(name).over(cumulative_window).alias(name)
            for name, agg_func in PRICE_AGGREGATES.items()
        ),
    )
    as_of_dates = F.filter(
        ingestion_dates,
        lambda day: (day >= F.col("known_from"))
        & ~(day >= F.col("until")).eqNullSafe(True),
    )
    return price_statistics(
        totals.withColumn("as_of_date", F.explode(as_of_dates)), "as_of_date"
    )


def gap_filled_demand(demand: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Resample each region's demand to the five-minute grid, linearly interpolating and flagging short gaps.

    Off-grid readings are used only as interpolation endpoints. Gaps over ``max_gap_minutes`` are not filled.
    """
    demand_mw = F.col("total_demand_mw")
    current_ts = F.unix_seconds("interval_datetime")
    max_gap_seconds = 60 * max_gap_minutes
    readings = demand.filter(demand_mw.isNotNull()).select(
        "region_id", "interval_datetime", demand_mw
    )
    with_previous = with_lookback(
        readings,
        "region_id",
        max_gap_seconds,
        lambda window: {
            "then": F.lag(current_ts).over(window),
            "was": F.lag(demand_mw).over(window),
        },
    )
    # Each reading generates the grid timestamps in the range (previous reading, current reading].
    prev_ts = F.when(
        current_ts - F.col("then") <= max_gap_seconds, F.col("then")
    ).otherwise(current_ts - 1)
    prev_mw = F.col("was")
    first_slot = F.floor(prev_ts / INTERVAL_SECONDS) + 1
    last_slot = F.floor(current_ts / INTERVAL_SECONDS)
    slot_ts = F.col("slot") * INTERVAL_SECONDS
    interpolated_mw = prev_mw + (demand_mw - prev_mw) * (slot_ts - prev_ts) / (
        current_ts - prev_ts
    )
    return with_previous.withColumn(
        "slot",
        F.explode(F.when(first_slot <= last_slot, F.sequence(first_slot, last_slot))),
    ).select(
        "region_id",
        F.timestamp_seconds(slot_ts).alias("interval_datetime"),
        F.when(slot_ts == current_ts, demand_mw)
        .otherwise(interpolated_mw)
        .alias("total_demand_mw"),
        (slot_ts != current_ts).alias("is_estimated"),
    )
