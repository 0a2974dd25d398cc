"""Successor of each row within its key, without putting a key in one task.

A window ``lead`` over ``partitionBy(key)`` sends every row of a key to one
task. Here rows are first range-partitioned on ``(key, order…)``: Spark samples
the composite key, so a key holding a large share of all rows is cut into
several ranges by its order values. The ranges are checkpointed to the shared
checkpoint folder so that every later pass sees the same ones. A window then
finds successors within each range and key. The successor of a range's last row
is the first row of the next range, taken from a small table holding one row per
range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etabflow.session import shared_dir


def next_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``carry``: the value of ``c`` in the
    following row of the same ``key`` when rows are sorted by ``order``
    (which must be unique within a key); null for the last row of a key and for
    rows without a key."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    carried = F.struct(*carry)
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(key, *order, carried.alias("carried"))).alias("first"))
    next_range = firsts.select("_range", F.lead("first").over(Window.orderBy("_range")).alias("_after"))
    in_range = F.lead(carried).over(Window.partitionBy("_range", key).orderBy(*order))
    in_next_range = F.when(F.col(f"_after.{key}") == F.col(key), F.col("_after.carried"))
    successor = F.when(F.col(key).isNotNull(), F.coalesce("_in_range", in_next_range))
    return (
        ranged.withColumn("_in_range", in_range)
        .join(F.broadcast(next_range), "_range")
        .withColumn("_next", successor)
        .select(*df.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in carry])
    )
