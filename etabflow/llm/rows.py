"""Telling the rows of a table apart when it has no reliable key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etabflow.session import shared_dir


def _hashable(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return all(_hashable(f.dataType) for f in kind)
    if isinstance(kind, T.ArrayType):
        return _hashable(kind.elementType)
    return not isinstance(kind, (T.MapType, T.VariantType))


def row_hash(table: DataFrame, seed: int = 0) -> Column:
    """A 64-bit hash over all columns that Spark can hash.

    Documents that share a text or an id still get hashes of their own; only
    rows equal in every such column share one.
    """
    columns = [table[f"`{f.name}`"] for f in table.schema if _hashable(f.dataType)]
    return F.xxhash64(F.lit(seed), *columns)


def settled(table: DataFrame) -> DataFrame:
    """The table written to the shared checkpoint folder and read from there,
    so that it is computed once and survives lost executors."""
    shared_dir(table.sparkSession)
    return table.checkpoint()
