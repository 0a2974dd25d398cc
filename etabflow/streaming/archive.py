"""An archive of the change feed by day of change, for years of daily runs.

Each run takes in what has arrived since the last one. A message is stored once,
even if a copy arrives much later: a copy has the same day of change, so only
the archived days that occur in new messages are looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from etabflow import functions as fx
from etabflow.streaming import changes as st

_STORED = f"{st.FEED_SCHEMA}, batch int, attempt string, day date"


def _read(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _STORED).drop("batch", "attempt")
    return spark.read.schema(_STORED).option("basePath", path).parquet(*folders).drop("batch", "attempt")


def _write(messages: DataFrame, target: str) -> None:
    """Few files a day, but several for a day with very many messages."""
    messages.hint("rebalance", "day").write.partitionBy("day").parquet(target)


def _archiver(path: str) -> Callable[[DataFrame, int], None]:
    def archive(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = st.committed_runs(spark, path)
        if runs and runs[-1].last >= batch_id:
            # The last run stored this batch, but stopped before it recorded that.
            return
        messages = batch.withColumn("day", fx.utc_day("changed_at")).dropDuplicates(["change_id"])
        days = [row.day for row in messages.select("day").distinct().collect()]
        known = _read(spark, path, [f"{path}/{run.folder}" for run in runs]).where(F.col("day").isin(days))
        new = messages.join(known.select("day", "change_id"), ["day", "change_id"], "left_anti")
        st.commit_batch(spark, path, batch_id, lambda target: _write(new, target))

    return archive


def run_archive(feed: DataFrame, checkpoint: str, path: str, every: str | None = None) -> StreamingQuery:
    """Take in all messages that ``checkpoint`` doesn't record as archived yet."""
    return st.run_to_end(feed, checkpoint, _archiver(path), "append", every=every)


def merge_archive(spark: SparkSession, path: str, at_once: int = st.MERGED_AT_ONCE) -> list[str]:
    """Merge the small files of earlier runs, day by day; returns the folders
    that are no longer needed (see :func:`etabflow.streaming.changes.merge_batches`)."""
    return st.merge_batches(spark, path, lambda folders, target: _write(_read(spark, path, folders), target), at_once)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived message once, with its ``day``. A filter on ``day`` reads
    the files of those days only."""
    folders = [f"{path}/{folder}" for folder in st.committed_attempts(spark, path)]
    rows = _read(spark, path, folders)
    return rows.select("day", *[c for c in rows.columns if c != "day"])
