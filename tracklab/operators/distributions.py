"""Comparison of how numeric columns are distributed in two tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.session import materialize


def _values(df: DataFrame, columns: list, side: int) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).select("feature", "value", F.lit(1 - side).alias("a"), F.lit(side).alias("b"))


def compare_columns(a: DataFrame, b: DataFrame, columns: list) -> DataFrame:
    """(feature, n_a, n_b, mean_a, mean_b, gap), one row for each of `columns`.

    gap is the greatest difference between the shares of rows at or below any
    value (the Kolmogorov-Smirnov statistic), over all rows; null if a side has
    none.  Equal values are counted first, then laid out in ranges; running
    counts go over the ranges' totals and within each range.
    """
    counts = (_values(a, columns, 0).unionAll(_values(b, columns, 1)).where("value IS NOT NULL")
              .groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    ranged = materialize(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()), "value-counts")
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("feature", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    before = totals.select("feature", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    sums = ranged.groupBy("feature").agg(
        *[F.sum(c).alias(f"n_{c}") for c in "ab"],
        *[F.try_divide(F.sum(F.when(F.col(c) > 0, F.col("value") * F.col(c))), F.sum(c)).alias(f"mean_{c}") for c in "ab"])
    within = Window.partitionBy("feature", "range").orderBy("value")
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.sum(c).over(within), F.col(f"n_{c}"))
    # One row per column and range, and one per column.
    gaps = (ranged.join(F.broadcast(before), ["feature", "range"]).join(F.broadcast(sums), "feature")
            .select("feature", F.abs(share("a") - share("b")).alias("gap")).groupBy("feature").agg(F.max("gap").alias("gap")))
    every = a.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return (every.join(F.broadcast(sums), "feature", "left").join(F.broadcast(gaps), "feature", "left")
            .select("feature", *[F.coalesce(f"n_{c}", F.lit(0)).cast("long").alias(f"n_{c}") for c in "ab"], "mean_a", "mean_b", "gap"))
