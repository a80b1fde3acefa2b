"""Market indices from trades: the mean move of several instruments since a common start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import epoch_second
from tickwise.operators.analytics import DAY_MS, with_previous
from tickwise.operators.trades import canonical_symbol
from tickwise.session import materialize

MOVE = "decimal(38,15)"  # a leg's value relative to its start; exact sums of moves can't drift
_HOUR_S = 3600


def leg_values(trades: DataFrame, listed: DataFrame) -> DataFrame:
    """VWAP per index, leg and second with trades: ``index_name, instrument, second, v``.

    Spellings of a symbol are unified. Trades without a positive price and quantity
    are left out, and so are those dated more than a day from their arrival.
    """
    legs = listed.select("index_name", canonical_symbol(F.col("symbol")).alias("instrument")).where(
        "instrument is not null").distinct()
    usable = (F.col("price") > 0) & (F.col("quantity") > 0) & (F.abs(F.col("ts_ms") - F.col("ingest_ms")) <= DAY_MS)
    seconds = trades.where(usable).groupBy(
        canonical_symbol(F.col("symbol")).alias("instrument"), epoch_second(F.col("ts_ms")).alias("second")).agg(
        (F.sum(F.col("price") * F.col("quantity")).cast("double") / F.sum("quantity").cast("double")).alias("v"))
    return seconds.join(legs, "instrument").select("index_name", "instrument", "second", "v")


def index_levels(trades: DataFrame, listed: DataFrame) -> DataFrame:
    """Each index's level in every second in which one of its legs trades.

    ``listed`` names each index's legs: ``index_name, symbol``; repeated entries and
    legs that never trade don't count. An index starts at 100, in the first second at
    which all its legs have traded. From then on its level is 100 times the mean of its
    legs' values relative to that start, where a leg keeps its last value until it
    trades again. A level is thus the running sum of its legs' moves, so no second
    needs the values of legs that don't trade in it. Running sums are taken per hour
    and added to those of earlier hours.
    """
    values = materialize(leg_values(trades, listed), "leg_values")
    starts = values.groupBy("index_name", "instrument").agg(F.min("second").alias("first")).groupBy("index_name").agg(
        F.max("first").alias("base"), F.count("*").cast("int").alias("legs"))
    dated = values.join(starts, "index_name")
    bases = dated.where("second <= base").groupBy("index_name", "instrument").agg(F.max_by("v", "second").alias("base_v"))
    relative = dated.where("second >= base").join(bases, ["index_name", "instrument"]).select(
        "index_name", "instrument", "second", "legs", (F.col("v") / F.col("base_v")).cast(MOVE).alias("value"))
    moves = with_previous(relative, ["index_name", "instrument"], "second", ["value"], F.floor(F.col("second") / _HOUR_S))
    move = F.col("value") - F.coalesce("prev_value", F.lit(1).cast(MOVE))
    seconds = materialize(moves.groupBy("index_name", "second", "legs").agg(
        F.count("*").cast("int").alias("trading"), F.sum(move).cast(MOVE).alias("move")), "index_moves").withColumn(
        "_hour", F.floor(F.col("second") / _HOUR_S))
    earlier = Window.partitionBy("index_name").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.groupBy("index_name", "_hour").agg(F.sum("move").alias("_sum")).select(
        "index_name", "_hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(MOVE).alias("_before"))
    within = Window.partitionBy("index_name", "_hour").orderBy("second")
    total = F.sum("move").over(within).cast(MOVE) + F.col("_before")
    return seconds.join(before, ["index_name", "_hour"]).select(
        "index_name", "second", "legs", "trading", (100 + 100 * total.cast("double") / F.col("legs")).alias("level"))
