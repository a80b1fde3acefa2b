"""The VWAP history as a named table in the session's catalog, for SQL by name and day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.history import HISTORY_COLUMNS, HISTORY_SCHEMA, store_order

TABLE = "agg.vwap"


def define_history(spark: SparkSession, folder: str, name: str = TABLE, reset: bool = False) -> None:
    """Create the history table ``name`` and its namespace where they are missing; ``folder`` takes its files.

    ``reset`` starts again with an empty table in a new folder. The old files
    stay until their owner removes them, so running queries can finish. A table whose
    files would go with it is therefore never replaced.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")
    if reset and spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} owns its files, which a reset would delete")
        spark.sql(f"DROP TABLE {name}")
    location = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({HISTORY_SCHEMA}) USING parquet "
              f"PARTITIONED BY (window_date) LOCATION '{location}'")


def append_history(rows: DataFrame, name: str = TABLE) -> None:
    """Add history rows to the table; new days are registered in the catalog."""
    store_order(rows.select(*HISTORY_COLUMNS)).write.insertInto(name)


def stored_days(spark: SparkSession, name: str = TABLE) -> DataFrame:
    """Rows, windows, symbols and window-end range of every day that the catalog lists for the table.

    Distinct windows and symbols are counted by grouping in steps, so no task gathers a day.
    """
    days = spark.sql(f"SHOW PARTITIONS {name}").select(
        F.to_date(F.substring_index("partition", "=", -1)).alias("window_date"))
    ends = [F.min("first_end").alias("first_end"), F.max("last_end").alias("last_end")]
    windows = spark.table(name).groupBy("window_date", "symbol", "window_start").agg(
        F.count("*").alias("stored_rows"), F.min("window_end").alias("first_end"), F.max("window_end").alias("last_end"))
    symbols = windows.groupBy("window_date", "symbol").agg(
        F.sum("stored_rows").alias("stored_rows"), F.count("*").alias("windows"), *ends)
    totals = symbols.groupBy("window_date").agg(
        F.sum("stored_rows").alias("stored_rows"), F.sum("windows").alias("windows"), F.count("*").alias("symbols"), *ends)
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return days.join(totals, "window_date", "left").select(
        "window_date", count("stored_rows"), count("windows"), count("symbols"), "first_end", "last_end")
