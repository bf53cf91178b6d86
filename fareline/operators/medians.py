"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.sources import written


def exact_medians(df: DataFrame, keys: list[str], value: str, median: str) -> DataFrame:
    """``(keys..., rows, valued, median)``: per group its rows, those with a value, and their exact median.

    The median is the middle value, or the mean of the two middle ones; it is
    null without values.  Keys may not be null.

    No task holds a group.  Equal values are counted together first.  Counts
    per whole number tell which ones hold the middle; only values there are
    ranked.  That suits measures that spread over some thousand whole numbers.
    """
    counts = written(df.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")), "value-counts")
    slices = counts.groupBy(*keys, F.floor("value").alias("whole")).agg(F.sum("n").alias("n"))
    totals = slices.groupBy(*keys).agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("whole").isNotNull(), F.col("n"))), F.lit(0)).alias("valued"))
    low, high = F.floor((F.col("valued") + 1) / 2), F.floor(F.col("valued") / 2) + 1

    def up_to(*order: str) -> F.Column:
        return F.sum("n").over(Window.partitionBy(*keys, *order[:-1]).orderBy(order[-1]))

    ranked = slices.where("whole is not null").withColumn("last", up_to("whole")).join(totals, keys)
    middle = ranked.where((F.col("last") >= low) & (F.col("last") - F.col("n") < high)).select(*keys, "whole", (F.col("last") - F.col("n")).alias("before"), "valued")
    values = counts.withColumn("whole", F.floor("value")).join(middle, [*keys, "whole"]).withColumn("last", F.col("before") + up_to("whole", "value"))
    # A value takes the ranks last - n + 1 to last; it counts once for each middle rank among them.
    hits = sum(((F.col("last") >= rank) & (F.col("last") - F.col("n") < rank)).cast("int") for rank in (low, high))
    medians = values.groupBy(*keys).agg((F.sum(F.col("value") * hits) / 2).alias(median))
    return totals.join(medians, keys, "left").select(*keys, "rows", "valued", median)
