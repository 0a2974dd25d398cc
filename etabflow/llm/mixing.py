"""Mix sources to target weights along a training curriculum.

Each source has a weight schedule: its weight at the start and at the end of
training, linear in between. Integrating the schedule gives the source's share
of all tokens; inverting its cumulative demand gives the moment at which each
document is due. Sorting the documents by that moment by range gives the
training order. All work is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etabflow.llm.rows import row_hash
from etabflow.llm.words import WORD_PATTERN

#: Weights at the start and end of training, dealt to the sources in code-point
#: order and repeating. All start alike; over the whole run they average 3, 1, 2.
SCHEDULES = ((2.0, 4.0), (2.0, 0.0), (2.0, 2.0))
#: Rows of a source summed up in one window.
BUCKET_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, share: float, max_repeats: int, schedules: Sequence[tuple[float, float]] = SCHEDULES
) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per source (``source``, ``source_size``). Targets are
    in proportion to the integrated schedules and add up to ``share`` times all
    words, but stop at ``max_repeats`` times the source; what a full source
    can't take goes to the others by weight. Returns ``sizes`` with ``target``
    and the schedule (``from_weight``, ``to_weight``).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(schedules))) + 1
    pick = lambda end: F.element_at(F.array(*[F.lit(float(s[end])) for s in schedules]), turn)
    weighted = sizes.select("*", pick(0).alias("from_weight"), pick(1).alias("to_weight")).withColumn(
        "weight", (F.col("from_weight") + F.col("to_weight")) / 2
    )
    # Sources fill up in the order of cap / weight. The words per weight left
    # for a source and those after it rise until the first one that stays
    # below its cap, and fall from then on: their maximum is the level of all
    # sources that aren't full.
    full = F.col("source_size") * float(max_repeats)
    filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(Window.partitionBy()) * share
    level = (wanted - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level)
    target = F.least(full, F.max("level").over(Window.partitionBy()) * F.col("weight"))
    return levels.select("source", "source_size", "from_weight", "to_weight", target.alias("target"))


def moment_due(done: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a source has given the part ``done`` of its words, if its
    weight goes from ``start`` to ``end``: the inverse of the weight's integral."""
    slope = end - start
    root = F.sqrt(F.greatest(start * start + slope * (start + end) * done, F.lit(0.0)))
    return F.when(slope == 0, done).otherwise((root - start) / slope)


def place_documents(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    share: float = 1.5,
    max_repeats: int = 2,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    seed: int = 42,
) -> DataFrame:
    """When each document is due in the mix, if at all.

    One row per input row: ``document`` (all its columns), ``size`` (words;
    a null text has none), ``source_size``, ``target`` and ``moments``, one
    value from 0 to 1 for each time the document is used, at most
    ``max_repeats``. A source's documents come in seeded random order, as often
    as its target reaches; the last one is taken if half of it or more fits.

    Null sources form a source of their own. Documents without words are used
    while their source's demand lasts. Rows equal in all columns are documents
    of their own. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"),
        docs[f"`{source}`"].alias("source"),
        word_count(docs[f"`{text}`"]).alias("size"),
        row_hash(docs, seed).alias("draw"),
    )
    # Running sums over a source in two steps, so that a source holding much of
    # the table is spread over many tasks: sums of buckets, then within each.
    buckets = docs.count() // BUCKET_ROWS + 1
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("before"), "bucket_size")
    sizes = sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = source_targets(sizes, share, max_repeats, schedules)
    places = sums.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    places = places.select("s.source", "bucket", "before", "source_size", "target", "from_weight", "to_weight")

    inside = Window.partitionBy("source", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .alias("r")
        .join(places.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.bucket") == F.col("p.bucket")))
    )
    middle = F.col("before") + F.col("within") + F.col("size") / 2
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: middle + k * F.col("source_size")),
        lambda at: at <= F.col("target"),
    )
    moments = F.transform(
        uses, lambda at: moment_due(F.coalesce(at / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0)), F.col("from_weight"), F.col("to_weight"))
    )
    return placed.select("document", "size", "source_size", "target", moments.alias("moments"))


def training_order(placed: DataFrame) -> DataFrame:
    """The mix itself: each document once per use, with its ``moment``,
    range-sorted so that the files follow one another in training order."""
    return placed.select("document", F.explode("moments").alias("moment")).orderBy("moment")
