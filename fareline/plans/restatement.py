"""What a re-issued month changes in the published daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import round_half_away


def daily_parts(fact: DataFrame) -> DataFrame:
    """``(source_month, date_key, trips, revenue)``: each file month's share in the daily figures.

    The figures of a day are the sums of its parts, so replacing a month needs
    no other month's trips.
    """
    return fact.groupBy("source_month", F.col("pickup_date_key").alias("date_key")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def daily_restatement(parts: DataFrame, new_parts: DataFrame, month: str) -> DataFrame:
    """Days whose trips or revenue (2 dp) change if ``new_parts`` replaces ``month`` in ``parts``.

    A side without the day has 0 trips and NULL revenue.
    """
    old, new = F.lit(True), F.col("source_month") != F.lit(month)
    sides = parts.select("*", old.alias("old"), new.alias("new")).unionByName(new_parts.select("*", F.lit(False).alias("old"), F.lit(True).alias("new")))

    def figures(side: str) -> list[F.Column]:
        return [
            F.coalesce(F.sum(F.when(F.col(side), F.col("trips"))), F.lit(0)).alias(f"{side}_trips"),
            F.sum(F.when(F.col(side), F.col("revenue"))).alias(f"{side}_revenue"),
        ]

    days = sides.groupBy("date_key").agg(*figures("old"), *figures("new"))
    days = days.select("date_key", "old_trips", "new_trips", *[round_half_away(c, 2).alias(c) for c in ("old_revenue", "new_revenue")])
    return days.where((F.col("old_trips") != F.col("new_trips")) | ~F.col("old_revenue").eqNullSafe(F.col("new_revenue")))
