"""Consecutive numbers for values in order, without sorting a group in one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trisketch.plans.output import write_table


def consecutive_numbers(values: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """``by…, value, number``: 0, 1, 2, … in the order of ``value`` within each group.
    The rows of ``values`` are distinct.

    Rows are put into ranges, numbered within their range, and moved on by the rows
    of the ranges before; only the ranges' counts are ever summed in one place."""
    by = list(by)
    ranged = values.select(*by, value).repartitionByRange(*by, value).withColumn("range", F.spark_partition_id())
    ranged = write_table(ranged, f"{out}/ranges")
    earlier = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*by, "range").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select(*by, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*by, "range").orderBy(value)) - 1
    numbered = ranged.withColumn("within", within).join(starts, [*by, "range"])
    return numbered.select(*by, value, (F.col("start") + F.col("within")).alias("number"))
