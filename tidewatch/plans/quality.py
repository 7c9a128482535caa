"""Store quality checks: names the station map does not pair, and stored rows
with a null key part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.tables import read_table


def unmapped_names(levels: DataFrame, forecasts: DataFrame, station_map: DataFrame) -> DataFrame:
    """Stored gauge names and forecast places the map does not pair, exact text."""
    st = (
        levels.where(F.col("station").isNotNull())
        .groupBy(F.col("station").alias("name"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(station_map.select(F.col("station").alias("name")), "name", "left_anti")
        .select(F.lit("station").alias("kind"), "name", "n_rows")
    )
    pl = (
        forecasts.where(F.col("place").isNotNull())
        .groupBy(F.col("place").alias("name"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(station_map.select(F.col("place").alias("name")), "name", "left_anti")
        .select(F.lit("place").alias("kind"), "name", "n_rows")
    )
    return st.unionByName(pl)


def store_null_keys(levels: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Stored rows whose key has a null part, counted per table, name and part."""
    parts = [
        levels.where(F.col("station").isNull()).select(
            F.lit("stored_levels").alias("table"), F.col("station").alias("name"), F.lit("station").alias("null_column")
        ),
        levels.where(F.col("ts").isNull()).select(
            F.lit("stored_levels").alias("table"), F.col("station").alias("name"), F.lit("ts").alias("null_column")
        ),
        forecasts.where(F.col("place").isNull()).select(
            F.lit("stored_forecasts").alias("table"), F.col("place").alias("name"), F.lit("place").alias("null_column")
        ),
        forecasts.where(F.col("valid_ts").isNull()).select(
            F.lit("stored_forecasts").alias("table"), F.col("place").alias("name"), F.lit("valid_ts").alias("null_column")
        ),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table", "name", "null_column").agg(F.count(F.lit(1)).alias("n_rows"))


def run_unmapped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmapped_names(
        read_table(spark, tables_dir, "stored_levels"),
        read_table(spark, tables_dir, "stored_forecasts"),
        read_table(spark, tables_dir, "station_map"),
    )


def run_store_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_null_keys(read_table(spark, tables_dir, "stored_levels"), read_table(spark, tables_dir, "stored_forecasts"))
