"""Definitions of the three source feeds and the schemas of the tables derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
TIMESTAMP = TimestampType()
DATE = DateType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A type of source file delivered by the market.

    ``fields`` lists the columns in file order and ``key`` is the unit or region ID column.
    Deduplication keeps the row that sorts highest by ``precedence``, with nulls lowest.
    ``precedence`` includes every value column, so the result is deterministic regardless of read order.
    """

    name: str
    landing_folder: str
    fields: dict[str, DataType]
    key: str
    precedence: tuple[str, ...]

    @property
    def bronze_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def lines_name(self) -> str:
        return f"{self.name}_csv"

    @property
    def bronze_schema(self) -> StructType:
        return schema_of(
            **self.fields,
            ingestion_date=DATE,
            source_file_name=TEXT,
            ingested_at=TIMESTAMP,
        )

    @property
    def values(self) -> list[str]:
        """The source columns, excluding the key and interval timestamp."""
        return [
            name for name in self.fields if name not in (self.key, "interval_datetime")
        ]


@dataclass(frozen=True, eq=False)
class IntervalFeed(Feed):
    """A feed with one row per key and five-minute interval; ``measure`` names its primary measure column."""

    measure: str

    @property
    def silver_name(self) -> str:
        return f"{self.name}_interval"

    @property
    def grain(self) -> list[str]:
        return [self.key, "interval_datetime"]

    @property
    def silver_schema(self) -> StructType:
        """The silver schema. Includes ``ingested_at`` so a late-arriving row cannot overwrite a newer correction."""
        source_fields = {name: self.fields[name] for name in (self.key, *self.values)}
        return schema_of(
            interval_datetime=TIMESTAMP,
            dispatch_date=DATE,
            **source_fields,
            ingested_at=TIMESTAMP,
        )


DISPATCH = IntervalFeed(
    name="unit_dispatch",
    landing_folder="raw/market/unit_dispatch",
    fields={
        "interval_datetime": TEXT,
        "duid": TEXT,
        "region_id": TEXT,
        "dispatch_mw": NUMBER,
        "availability_mw": NUMBER,
        "fuel_type": TEXT,
    },
    key="duid",
    precedence=(
        "ingested_at",
        "dispatch_mw",
        "availability_mw",
        "region_id",
        "fuel_type",
    ),
    measure="dispatch_mw",
)

DEMAND = IntervalFeed(
    name="region_demand",
    landing_folder="raw/market/region_demand",
    fields={
        "interval_datetime": TEXT,
        "region_id": TEXT,
        "rrp": NUMBER,
        "total_demand_mw": NUMBER,
        "scheduled_generation_mw": NUMBER,
    },
    key="region_id",
    precedence=("ingested_at", "rrp", "total_demand_mw", "scheduled_generation_mw"),
    measure="rrp",
)

GENERATORS = Feed(
    name="reference_generators",
    landing_folder="raw/reference",
    fields={
        "duid": TEXT,
        "station_name": TEXT,
        "fuel_type": TEXT,
        "region_id": TEXT,
        "registered_capacity_mw": NUMBER,
        "owner": TEXT,
    },
    key="duid",
    precedence=(
        "station_name",
        "fuel_type",
        "region_id",
        "registered_capacity_mw",
        "owner",
    ),
)

INTERVAL_FEEDS = (DISPATCH, DEMAND)
FEEDS = (DISPATCH, DEMAND, GENERATORS)

HISTORY_NAME = "reference_generators_scd2"
HISTORY_SCHEMA = schema_of(
    duid=TEXT,
    station_name=TEXT,
    region_id=TEXT,
    fuel_type=TEXT,
    owner=TEXT,
    registered_capacity_mw=NUMBER,
    effective_from=TIMESTAMP,
    effective_to=TIMESTAMP,
)

ENRICHED_NAME = "unit_dispatch_enriched_mv"
ENRICHED_SCHEMA = schema_of(
    interval_datetime=TIMESTAMP,
    dispatch_date=DATE,
    region_id=TEXT,
    duid=TEXT,
    dispatch_mw=NUMBER,
    availability_mw=NUMBER,
    station_name=TEXT,
    fuel_type=TEXT,
    owner=TEXT,
    registered_capacity_mw=NUMBER,
)
