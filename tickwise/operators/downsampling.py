"""Thin stored VWAP series to a chart's width without losing their shape.

Each series is first reduced to the lowest and highest point of many short stretches,
by Spark's own aggregates. What is left per symbol has a fixed size, and is thinned to
the points that span the largest triangles with their neighbours.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.timecols import floor_div
from tickwise.operators.history import latest_per_window
from tickwise.session import materialize

STRETCHES = 4  # short stretches, each with two points, for every point that a chart keeps
_POINT = ["symbol", "window_start", "window_end", "vwap"]


def numbered_points(points: DataFrame) -> DataFrame:
    """Add each point's ``place`` in its series, from 0, and the series' ``length``; a task orders one day of a series."""
    day, order = F.to_date("window_end"), ["window_end", "window_start"]
    days = points.groupBy("symbol", day.alias("_day")).count()
    series = Window.partitionBy("symbol")
    before = F.sum("count").over(series.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("symbol", "_day", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("count").over(series).alias("length"))
    within = F.row_number().over(Window.partitionBy("symbol", "_day").orderBy(*order)) - 1
    return points.withColumn("_day", day).withColumn("_within", within).join(days, ["symbol", "_day"]).select(
        *points.columns, (F.col("_before") + F.col("_within")).alias("place"), "length")


def largest_triangles(points: list[tuple[int, int]], groups: int) -> list[int]:
    """Places of the first point, the last one and one of each group between: the corner of the largest triangle.

    A triangle's other corners are the point kept before and the mean of the next group.
    ``points`` are whole numbers, so areas compare exactly; the first of equals wins.
    """
    inner = len(points) - 2
    cuts = [1 - (-g * inner // groups) for g in range(groups + 1)]  # inner point i is in group groups * i // inner
    kept = [0]
    for g in range(groups):
        ahead = points[cuts[g + 1]:cuts[g + 2]] if g + 1 < groups else points[-1:]
        n, x, y = len(ahead), sum(p[0] for p in ahead), sum(p[1] for p in ahead)
        a, b = points[kept[-1]]
        area = lambda i: abs((points[i][0] - a) * (y - n * b) - (x - n * a) * (points[i][1] - b))
        kept.append(max(range(cuts[g], cuts[g + 1]), key=area))
    return [*kept, len(points) - 1]


def chart_points(history: DataFrame, points: int = 100) -> DataFrame:
    """At most ``points`` points per symbol of the latest stored VWAPs with volume: ``symbol, window_start, window_end, vwap``.

    Series that are short enough stay whole.
    """
    series = latest_per_window(history).where("qtySum > 0").select(*_POINT)
    numbered = materialize(numbered_points(materialize(series, "series")), "numbered_points")
    whole = numbered.where(F.col("length") <= points)
    groups = points - 2
    inner = numbered.where((F.col("length") > points) & (F.col("place") > 0) & (F.col("place") < F.col("length") - 1))
    stretch = floor_div(STRETCHES * groups * (F.col("place") - 1), F.col("length") - 2)
    row = F.struct("place", "window_start", "window_end", "vwap")
    extremes = inner.groupBy("symbol", stretch.alias("stretch")).agg(
        F.min_by(row, F.struct("vwap", "place")).alias("low"), F.max_by(row, F.struct("vwap", -F.col("place"))).alias("high"))
    ends = numbered.where((F.col("length") > points) & F.col("place").isin(0, F.col("length") - 1))
    candidates = extremes.select("symbol", F.explode(F.array_distinct(F.array("low", "high"))).alias("p")).select(
        "symbol", "p.*").unionByName(ends.select("symbol", "place", "window_start", "window_end", "vwap"))

    def thin(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        whole = [(int(t.value), int(v.scaleb(6))) for t, v in zip(rows["window_end"], rows["vwap"])]
        return rows.iloc[largest_triangles(whole, groups)][_POINT]

    thinned = candidates.groupBy("symbol").applyInPandas(thin, whole.select(*_POINT).schema)
    return whole.select(*_POINT).unionByName(thinned)
