"""Row numbers and running totals within large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forklore.session import stored_table


def running_total(df: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `value`, never null, over the group's rows up to this one by the columns `order`.

    A window over a group would put all of it into one task. Here the rows are sorted
    into ranges and stored with their total in the range, and only one sum for each
    group and range is added up. `order` should tell the rows of a group apart.
    """
    ranged = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = stored_table(ranged.withColumn("_value", value.cast("long")).withColumn("_place", F.sum("_value").over(within)), "ranges")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Every group value is kept in the key, null too.
    counts = (placed.groupBy("_range", *group).agg(F.sum("_value").alias("_n"))
              .select(F.col("_range"), F.struct(*group).alias("_group"),
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    same = F.col("p._range").eqNullSafe(F.col("c._range")) & F.struct(*[F.col(f"p.{g}") for g in group]).eqNullSafe(F.col("c._group"))
    return (placed.alias("p").join(counts.alias("c"), same)
            .select(*[F.col(f"p.{c}") for c in df.columns], (F.col("_before") + F.col("_place")).alias(name)))


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add `name`: each row's place in its group, from 1, by the columns `order`."""
    return running_total(df, group, order, F.lit(1), name)
