"""Join helpers.

Small configuration tables (assignment specs, staff lists, nickname files)
are joined without broadcast hints. Spark broadcasts a side only when its size
is known to be under `spark.sql.autoBroadcastJoinThreshold`: at planning time
from the Parquet file sizes, and again at run time when adaptive execution has
measured the shuffled side. Beyond that size the join stays a shuffle join,
so a configuration table that grows never overflows executor memory.

Tables with rows for every student are joined with `large_join`: their stored files are
compressed so well that their size alone would have the planner broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def starter_folders(specs: DataFrame) -> DataFrame:
    """(course, assignment, starter_folder) from the assignment specs."""
    return specs.select("course", "assignment", "starter_folder")


def large_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input, by shuffling and sorting both, so that
    neither has to fit into the driver's memory or into each executor's."""
    return left.join(right.hint("merge"), keys, how)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, for repartitions whose count
    must not be coalesced away (compute-heavy stages on small inputs)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Buckets over which the rows of one large key are spread when each of them
# is paired with every row of a small side.
SPREAD_BUCKETS = 64


def spread_join(many: DataFrame, few: DataFrame, keys: list[str], spread_by: str,
                buckets: int = SPREAD_BUCKETS) -> DataFrame:
    """Join `many` (for example an assignment's students) to every row of
    `few` (its starter files) with the same `keys`.

    The output of a key is the product of its two sides, so a large key
    would be produced by one task. Each row of `many` gets a bucket from a
    hash of `spread_by`; `few` is repeated once per bucket (it is small), and
    the join runs on the keys plus the bucket, so a large key is spread over
    `buckets` tasks.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)).cast("int")
    left = many.withColumn("_bucket", bucket)
    right = few.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return left.join(right, [*keys, "_bucket"]).drop("_bucket")
