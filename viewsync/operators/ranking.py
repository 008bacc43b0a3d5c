"""Per-group ranking helpers that never put a whole large group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_buckets: int = 64, salt_of: Column | None = None) -> DataFrame:
    """The first ``k`` rows per group in a total ``order``, with their rank 1..k.

    First the top ``k`` per (group, salt) is kept, then the top ``k`` of those
    per group: the true top ``k`` always survives the first stage, and the
    second stage sees at most ``salt_buckets * k`` rows per group.
    """
    if salt_of is None:
        salt_of = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salt = salt_of
    staged = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = staged.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (first.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
            .drop("_salt", "_r1"))


def lower_median(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Exact lower median (smallest v with at least half the values at most v) per group, of whole seconds.

    Rows are counted per value first. Counts per day of difference show which day holds the median, and
    only that day's values are put in order, so no task sees all rows of a group or many equal values.
    """
    per_value = df.groupBy(*group, value).agg(F.count("*").alias("_n")).withColumn("_day", F.floor(F.col(value) / 86400))
    per_day = per_value.groupBy(*group, "_day").agg(F.sum("_n").alias("_in_day"))
    whole = Window.partitionBy(*group)
    middle = (per_day.withColumn("_half", F.ceil(F.sum("_in_day").over(whole) / 2))
              .withColumn("_before", F.sum("_in_day").over(whole.orderBy("_day")) - F.col("_in_day"))
              .filter((F.col("_before") < F.col("_half")) & (F.col("_half") <= F.col("_before") + F.col("_in_day")))
              .select(*[F.col(c).alias(f"_m_{c}") for c in [*group, "_day"]], (F.col("_half") - F.col("_before")).alias("_place")))
    same = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in [*group, "_day"]]
    return (per_value.join(middle, same).withColumn("_upto", F.sum("_n").over(whole.orderBy(value)))
            .filter((F.col("_upto") >= F.col("_place")) & (F.col("_upto") - F.col("_n") < F.col("_place")))
            .select(*group, F.col(value).alias(name)))
