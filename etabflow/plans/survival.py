"""How long sites stay open: survival curves that count open sites correctly.

A site that is still open tells only that it lasted until the end of
observation. The Kaplan-Meier estimate uses it for exactly that time, where a
plain share of closed sites would take every open site for a lasting one.

Sites are first counted per activity and duration in days, so that an activity
holding most sites leaves a few thousand rows for the curves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etabflow import functions as fx

#: Four years have this many days; a year is a quarter of it.
FOUR_YEARS = 1461


def site_durations(establishments: DataFrame, until: _dt.date) -> DataFrame:
    """``(division, days, closed)`` per site: from its creation to its closure,
    or to ``until`` if it was still open then.

    Left out are sites created after ``until``, without a creation date, with a
    state other than 'A' or 'F', closed on an unknown date or before creation.
    """
    state = F.col("etatAdministratifEtablissement")
    sites = establishments.where(state.isin("A", "F")).select(
        F.substring("activitePrincipaleEtablissement", 1, 2).alias("division"),
        fx.lenient_date("dateCreationEtablissement").alias("created"),
        fx.closure_date(state, "dateDebut").alias("ended"),
        (state == "A").alias("active"),
    )
    known = sites.where((F.col("created") <= F.lit(until)) & (F.col("active") | (F.col("ended") >= F.col("created"))))
    closed = F.coalesce(F.col("ended") <= F.lit(until), F.lit(False))
    end = F.when(closed, F.col("ended")).otherwise(F.lit(until))
    return known.select("division", F.datediff(end, "created").alias("days"), closed.alias("closed"))


def survival_curves(durations: DataFrame) -> DataFrame:
    """Per division and whole year since creation: ``at_risk``, the sites seen
    for at least that long, and ``survival``, the chance to be open by then.

    A curve ends with the last year that some site reached. An unknown division
    (null) has a curve of its own.
    """
    counts = durations.groupBy("division", "days").agg(
        F.count(F.lit(1)).alias("sites"), F.count_if("closed").alias("closures")
    )
    by_days = Window.partitionBy("division").orderBy("days")
    seen = F.sum("sites").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    steps = counts.withColumn("step", 1 - F.col("closures") / seen).select(
        "division", "days", "sites", F.product("step").over(by_days.rowsBetween(Window.unboundedPreceding, 0)).alias("survival")
    )
    # A duration lowers the curve from the next whole year on, and its sites are
    # at risk up to the last whole year before it.
    lowers = F.struct(F.ceil(F.col("days") * 4 / FOUR_YEARS).alias("years"), "survival", F.lit(0).alias("sites"))
    reaches = F.struct(F.floor(F.col("days") * 4 / FOUR_YEARS).alias("years"), F.lit(None).cast("double").alias("survival"), "sites")
    years = steps.select("division", F.inline(F.array(lowers, reaches))).groupBy("division", "years").agg(
        F.min("survival").alias("survival"), F.sum("sites").alias("sites")
    )
    last = years.groupBy("division").agg(F.max("years").alias("last"))
    every = last.select("division", F.explode(F.sequence(F.lit(0), "last")).alias("years"))
    filled = every.withColumn("survival", F.lit(None).cast("double")).withColumn("sites", F.lit(0)).unionByName(years)
    grid = filled.groupBy("division", "years").agg(F.min("survival").alias("survival"), F.sum("sites").alias("sites"))
    by_year = Window.partitionBy("division").orderBy("years")
    curves = grid.select(
        "division",
        F.col("years").cast("int").alias("years"),
        F.sum("sites").over(by_year.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
        F.min("survival").over(by_year.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
    )
    return curves.where("years >= 1 AND at_risk > 0").fillna(1.0, ["survival"])
