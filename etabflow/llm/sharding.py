"""Shuffle a table of records into training shards of equal length.

Two passes. The first scatters the records over buckets by a seeded hash of
each record's place in its input file, so buckets are even and small enough
for memory whatever the records hold; the second shuffles each bucket
(``shuffle`` draws a Fisher-Yates permutation) and writes it. Buckets follow
one another in one long order that is cut into shards whose record counts
differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of input files whose records share a bucket.
BUCKET_FILE_BYTES = 16 << 20


def shuffle_into_shards(
    spark: SparkSession,
    source: str,
    target: str,
    shards: int,
    seed: int = 42,
    bucket_bytes: int = BUCKET_FILE_BYTES,
) -> DataFrame:
    """Shuffle the Parquet table at ``source`` into ``shards`` shards at ``target``.

    ``target`` must not exist. It gets one folder per shard (``shard=0``...)
    and holds each input row once: ``record`` (all columns of the row, so that
    no column name can clash), ``slot`` (its place in the shard, gapless from
    0) and ``shard``. Returns the written table.

    Null values and empty texts are records like any other, repeated rows are
    kept and scattered apart, and an empty table gives an empty result. The
    hash uses file names and row numbers, so a task that runs again after a
    lost executor sends every record to the same bucket.
    """
    table = spark.read.parquet(source)
    schema = T.StructType(
        [
            T.StructField("record", table.schema),
            T.StructField("slot", T.LongType()),
            T.StructField("shard", T.IntegerType()),
        ]
    )
    place = table.metadataColumn("_metadata")
    files = table.select(place["file_path"].alias("path"), place["file_size"].alias("bytes"))
    total_bytes = files.distinct().agg(F.sum("bytes")).first()[0] or 0
    buckets = int(total_bytes // bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), place["file_name"], place["row_index"]), F.lit(buckets))

    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (
        table.select(bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            "bucket",
            F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("before"),
            F.sum("records").over(everything).alias("total"),
        )
    )
    shuffled = (
        table.select(bucket.alias("bucket"), F.struct(*[table[f"`{c}`"] for c in table.columns]).alias("record"))
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
        .join(offsets, "bucket")
        .select("before", "total", F.posexplode("records").alias("at", "record"))
        .withColumn("position", F.col("before") + F.col("at"))
    )
    shard = F.expr(f"position * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    (
        shuffled.withColumn("shard", shard)
        .select("record", (F.col("position") - first).alias("slot"), F.col("shard").cast("int").alias("shard"))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(target)
    )
    return spark.read.schema(schema).parquet(target)
