"""The skew-safe successor operator against a window, including a key
holding most rows (made-up data)."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from etabflow.operators.sequence import next_in_order
from tests.helpers import spark_rows


def _window_version(df):
    w = Window.partitionBy("k").orderBy("t", "i")
    return df.select("k", "t", "i", "v", F.lead("t").over(w).alias("next_t"), F.lead("i").over(w).alias("next_i"))


def test_matches_window_with_hot_key(spark):
    base = dt.datetime(2026, 12, 1)
    rows = [("hot", base + dt.timedelta(minutes=m % 500), m, f"v{m}") for m in range(3000)]
    rows += [(f"k{j}", base + dt.timedelta(hours=j % 7), 10_000 + j, None) for j in range(400)]
    rows += [("tie", base, 1, "a"), ("tie", base, 2, "b")]
    df = spark.createDataFrame(rows, "k string, t timestamp, i bigint, v string").repartition(5)
    got = next_in_order(df, "k", ["t", "i"], ["t", "i"], partitions=12)
    assert got.columns == ["k", "t", "i", "v", "next_t", "next_i"]
    assert spark_rows(got) == spark_rows(_window_version(df))
    # The hot key is spread over several partitions.
    assert got.where("k = 'hot'").select(F.spark_partition_id()).distinct().count() > 1


def test_empty_and_single(spark):
    df = spark.createDataFrame([("a", dt.datetime(2026, 1, 1), 1, "x")], "k string, t timestamp, i bigint, v string")
    got = next_in_order(df, "k", ["t", "i"], ["t", "i"], partitions=4).collect()
    assert len(got) == 1 and got[0]["next_t"] is None and got[0]["next_i"] is None
