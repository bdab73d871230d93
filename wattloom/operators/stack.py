"""Union per-table results into a single DataFrame."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union DataFrames with the same columns, prepending a ``label`` column with each row's source name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)
