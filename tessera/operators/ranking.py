"""Running totals that never bring a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str | Column],
                       value: Column, name: str) -> DataFrame:
    """Add the total of ``value`` over the rows before each row of its group.

    Rows of a group are ordered by ``bucket`` and then by ``order``.  Only the
    bucket totals of a group are sorted together; the rows themselves meet at
    most with those of their own bucket, so a group may hold any share of all
    rows.  ``groups`` and ``bucket`` must not be null.  ``rows`` is evaluated twice.
    """
    keys = [*groups, bucket]
    earlier = Window.partitionBy(*groups or [F.lit(0)]).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before_bucket")))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, keys)
            .withColumn(name, F.col("_before_bucket") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_before_bucket"))
