"""What legal units combine: departments from stored summaries, and activities."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx

#: Logarithm of the entries in a department's summary. With 2**13 of them the
#: standard error is a ninetieth of the root of (shared units x all units).
SUMMARY_SIZE = 13
#: A set of activities counts from this many legal units and this share of them.
LEAST_UNITS, LEAST_SHARE = 10, 0.01


def department_summaries(establishments: DataFrame) -> DataFrame:
    """``(departement, summary)``: a sketch of fixed size of the legal units with
    an active site there. Summaries of parts of the register can be united."""
    active = establishments.where(fx.is_active("etatAdministratifEtablissement")).select(
        fx.department_of_postcode("codePostalEtablissement").alias("departement"), "siren"
    )
    known = active.where(F.col("departement").isNotNull())
    return known.groupBy("departement").agg(F.theta_sketch_agg("siren", SUMMARY_SIZE).alias("summary"))


def shared_legal_units(summaries: DataFrame) -> DataFrame:
    """About how many legal units each two departments share, from
    :func:`department_summaries` alone (one row per department)."""
    a, b = (summaries.select(F.col("departement").alias(f"departement_{s}"), F.col("summary").alias(s)) for s in "ab")
    pairs = a.join(F.broadcast(b), F.col("departement_a") < F.col("departement_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return pairs.select("departement_a", "departement_b", shared.cast("bigint").alias("shared_estimate"))


def activity_bundles(establishments: DataFrame) -> DataFrame:
    """Sets of activity divisions that legal units often combine.

    Counts legal units whose active sites have two divisions or more.
    ``legal_units`` have all divisions of the ``bundle``; ``lift`` compares their
    share with what chance would give if divisions were independent.
    """
    active = establishments.where(fx.is_active("etatAdministratifEtablissement"))
    division = F.substring("activitePrincipaleEtablissement", 1, 2)
    units = active.select("siren", division.alias("division")).where("division IS NOT NULL")
    baskets = units.groupBy("siren").agg(F.collect_set("division").alias("items")).where(F.size("items") > 1)
    baskets = baskets.select("items").persist()
    try:
        total = baskets.count()
        # A little below the limit, which is then applied to whole numbers.
        support = max(LEAST_UNITS / max(total, 1), LEAST_SHARE) * 0.999
        sets = FPGrowth(minSupport=min(support, 1.0)).fit(baskets).freqItemsets if total else None
    finally:
        baskets.unpersist()
    if sets is None:
        return establishments.sparkSession.createDataFrame([], "bundle string, legal_units bigint, lift double")
    least = F.greatest(F.lit(LEAST_UNITS), F.lit(total) / round(1 / LEAST_SHARE))
    sets = sets.where(F.col("freq") >= least).withColumn("bundle", F.array_join(F.array_sort("items"), "+"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    whole = sets.where(F.size("items") > 1).select("bundle", "freq", F.explode("items").alias("item")).join(single, "item")
    return whole.groupBy("bundle", F.col("freq").alias("legal_units")).agg((F.first("freq") / total / F.product("share")).alias("lift"))
