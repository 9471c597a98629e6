"""Looking back along a key's rows in time order, without bringing all of them into one task.

Rows are sorted per key and UTC day only. What a day inherits from the days before it
comes from one row per key and day, so a key with a large share of all rows is spread
over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions.timeparts import utc_day_number


def latest_so_far(rows: DataFrame, keys: list[str], order: list[str], value: Column, name: str,
                  before: bool = False) -> DataFrame:
    """Add ``name``, the greatest ``value`` among a key's rows up to and including each row's place.

    ``order`` starts with a timestamp column; ``value`` must not fall along it, as
    times and structs that start with a time don't. With ``before`` a row itself and
    those behind it don't count. NULL values are skipped; NULL without any value.
    """
    valued = rows.withColumns({"_value": value, "_day": utc_day_number(order[0])})
    within = Window.partitionBy(*keys, "_day").orderBy(*order)
    if before:
        within = within.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (valued.groupBy(*keys, "_day").agg(F.max("_value").alias("_last"))
               .select(*keys, "_day", F.max("_last").over(earlier).alias("_carried")))
    return (valued.withColumn("_own", F.max("_value").over(within)).join(carried, [*keys, "_day"])
            .withColumn(name, F.coalesce("_own", "_carried")).drop("_value", "_day", "_own", "_carried"))


def total_so_far(rows: DataFrame, keys: list[str], at: str, amount: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over a key's rows up to and including each row's instant ``at``."""
    dated = rows.withColumn("_day", utc_day_number(at))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dated.groupBy(*keys, "_day").agg(F.sum(amount).alias("_sum"))
               .select(*keys, "_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried")))
    own = F.sum(amount).over(Window.partitionBy(*keys, "_day").orderBy(at))
    return (dated.withColumn("_own", own).join(carried, [*keys, "_day"])
            .withColumn(name, F.col("_own") + F.col("_carried")).drop("_day", "_own", "_carried"))
