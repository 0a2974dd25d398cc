"""Filters, key deduplication, lookups and ranking on DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table broadcast to every task, as counted by text_bytes. Rows
# take a few times more in memory. Above it the lookup is a shuffled join.
BROADCAST_BYTE_LIMIT = 32 * 1024 * 1024


def filter_prefix(df: DataFrame, column: str, prefix: str | None) -> DataFrame:
    """Keep rows whose text column starts with ``prefix`` (null fails).

    A string column keeps the test as a Parquet ``StringStartsWith`` filter.
    No prefix means no filter.
    """
    if not prefix:
        return df
    return df.where(F.col(column).cast("string").startswith(prefix))


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose text column equals ``value`` exactly (null fails)."""
    return df.where(F.col(column).cast("string") == F.lit(value))


def smallest_per_key(
    df: DataFrame, key: str | Sequence[str], value: str, drop_null_keys: bool = False
) -> DataFrame:
    """One row per key with the smallest non-null value (code-point order).

    ``min`` is a partial aggregate: each task reduces its rows before the
    shuffle, so a key holding a third of all rows moves one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.min(value).alias(value))


def aggregate_for_join(df: DataFrame, keys: Sequence[str], *values: Column) -> DataFrame:
    """``df.groupBy(keys).agg(values)``, for a join back on ``keys``.

    A join reuses the partitioning of an aggregate on its own keys, and then
    adaptive execution can't split a key that holds a large share of the other
    side. Grouping by the keys and their hash gives the same groups but makes
    the join shuffle the (small) result itself, which leaves both sides free to
    be split.
    """
    grouped = df.groupBy(*keys, F.hash(*keys).alias("_key_hash"))
    return grouped.agg(*values).drop("_key_hash")


def text_bytes(df: DataFrame) -> int:
    """The size of all rows written as JSON, counted by a distributed job."""
    row = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns)
    return df.select(row.cast("long").alias("bytes")).agg(F.sum("bytes")).first()[0] or 0


def bounded_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast a lookup side whose counted size is within the limit; a
    larger one is joined by shuffling, whatever the optimizer estimates (it
    knows neither how many rows an ``explode`` makes nor how well files are
    compressed)."""
    return F.broadcast(df) if text_bytes(df) <= limit_bytes else df.hint("merge")


def label_or_code(
    df: DataFrame,
    labels: DataFrame | None,
    code: str = "qpv_code",
    label: str = "nom_qpv",
) -> DataFrame:
    """Attach ``label`` for ``code``, falling back to the code itself.

    ``labels`` holds one row per code (``code``, ``label``). Without a usable
    label table every row's label is its code.
    """
    if labels is None:
        return df.withColumn(label, F.col(code))
    joined = df.join(bounded_broadcast(labels), on=code, how="left")
    return joined.withColumn(label, F.coalesce(F.col(label), F.col(code)))


def rank_with_ties(
    df: DataFrame,
    measure: str,
    rank_name: str,
    top: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Competition rank (1 + rows strictly ahead) and keep ranks <= ``top``.

    Within each partition, a pre-filter keeps only rows whose measure reaches
    the ``top``-th largest distinct measure, so the final ranking window sees
    a bounded number of rows per partition. The global case (no partition)
    ranks on a single task after the bounded pre-filter, never the full input.
    """
    parts = list(partition_by)
    # Distinct measure values, with the number of rows holding each.
    counts = df.groupBy(*parts, measure).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*parts).orderBy(F.col(measure).desc())
    ahead = counts.withColumn(
        "_ahead",
        F.coalesce(
            F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    cutoff = ahead.where(F.col("_ahead") < top).select(
        *parts, measure, (F.col("_ahead") + 1).cast("int").alias(rank_name)
    )
    return df.join(cutoff, on=[*parts, measure], how="inner")

