"""Data-quality profiling: non-null counts per column, null cells, sparse columns.

Each table is profiled in one pass: a single aggregate computes ``count(*)`` and every
``count(column)`` (map-side partial counts, one tiny shuffle), and the one-row result is unpivoted
into one row per column with ``inline``.  Nothing but that single row of counts per table moves.
Empty text counts as present; only NULL is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, data_type, row_count, non_null_count) for every column."""
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.count(F.col(f"`{f.name}`")).alias("non_null_count"))
        for f in df.schema.fields
    ]
    one = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*structs).alias("cols"))
    return one.select(F.lit(table_name).alias("table_name"), "row_count", F.inline("cols")).select(
        "table_name", "column_name", "data_type", "row_count", "non_null_count"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def total_nulls(profile: DataFrame) -> DataFrame:
    """Null cells per table: the sum over columns of rows minus non-null values."""
    return profile.groupBy("table_name").agg(F.sum(F.col("row_count") - F.col("non_null_count")).alias("null_cells"))


def columns_with_nulls(profile: DataFrame) -> DataFrame:
    """Columns holding at least one NULL, with their NULL count."""
    return profile.select(
        "table_name", "column_name", (F.col("row_count") - F.col("non_null_count")).alias("null_count")
    ).where(F.col("null_count") > 0)


def columns_below_max(profile: DataFrame) -> DataFrame:
    """Columns filled less often than the table's fullest column."""
    top = F.max("non_null_count").over(Window.partitionBy("table_name"))
    return profile.withColumn("max_non_null_count", top).where(
        F.col("non_null_count") < F.col("max_non_null_count")
    ).select("column_name", "non_null_count", "max_non_null_count")


def non_null_counts_by(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per group of ``keys``: one row per column with its non-null count (one aggregate, unpivoted)."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("non_null_count")) for c in columns]
    return df.groupBy(*keys).agg(F.array(*structs).alias("cols")).select(*keys, F.inline("cols"))
