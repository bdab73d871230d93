"""Catalog registration that makes stored tables available to SQL clients."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wattloom.sources.files import Folder
from wattloom.sources.tables import DatePartitionedTable, VersionedTable

_FOLDER_PROPERTY = "wattloom.folder"


def _quote_identifier(identifier: str) -> str:
    return ".".join(
        "`" + part.replace("`", "``") + "`" for part in identifier.split(".")
    )


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database at the given location if it does not already exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(Folder(spark, path).path)}"
    )


def publish_table(name: str, table: DatePartitionedTable | VersionedTable) -> None:
    """Register an external table if it does not exist, and sync its location or partitions.

    Raises ``ValueError`` if the name is already registered for different data.
    """
    spark = table.spark
    quoted_name = _quote_identifier(name)
    is_partitioned = isinstance(table, DatePartitionedTable)
    location = Folder(
        spark,
        table.path if is_partitioned else f"{table.path}/{table.version() or 'empty'}",
    )
    location.create()
    if spark.catalog.tableExists(quoted_name):
        if (
            spark.sql(
                f"SHOW TBLPROPERTIES {quoted_name} ('{_FOLDER_PROPERTY}')"
            ).first()["value"]
            != table.path
        ):
            raise ValueError(
                f"{name} already names a table outside {table.path}; choose another catalog prefix"
            )
        if not is_partitioned:
            spark.sql(
                f"ALTER TABLE {quoted_name} SET LOCATION {_quote_literal(location.path)}"
            )
    else:
        columns = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in table.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_columns)})"
            if is_partitioned
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted_name} ({columns}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(location.path)} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_quote_literal(table.path)})"
        )
    if is_partitioned:
        spark.sql(f"MSCK REPAIR TABLE {quoted_name} SYNC PARTITIONS")


def publish_ordered_view(
    spark: SparkSession, name: str, table_name: str, sort_column: str
) -> None:
    """Create or replace a view that orders a table by ``sort_column`` and excludes that column."""
    query = f"SELECT * EXCEPT ({sort_column}) FROM {_quote_identifier(table_name)} ORDER BY {sort_column}"
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(name)} AS {query}")
