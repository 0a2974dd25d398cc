"""What sites at the same address tell about one another.

One address may hold a large share of all sites, so sites are never paired
with one another: each address is first reduced to a few rows, which its sites
are then joined to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.operators.relational import aggregate_for_join, filter_equals
from etabflow.plans.register import METROPOLITAN_EPSG

# How soon after a closure another legal unit's opening counts as a takeover.
SUCCESSION_DAYS = 90


def site_address() -> Column:
    """The address key of an establishment row."""
    return fx.address_key(
        "numeroVoieEtablissement",
        "indiceRepetitionEtablissement",
        "typeVoieEtablissement",
        "libelleVoieEtablissement",
        "codePostalEtablissement",
    )


def zone_status_recovery(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    """The likely zone status of each site that has no geolocation.

    The zone code that most geolocated sites at the same address carry is taken
    over, with the number of sites that have any code there and of those that
    agree. Without such a site the status is null: unknown, not outside.
    """
    sites = establishments.select("siret", site_address().alias("address_key"))
    codes = (
        filter_equals(geolocations, "epsg", METROPOLITAN_EPSG)
        .where("plg_qp24 IS NOT NULL AND plg_qp24 <> ''")
        .select("siret", F.col("plg_qp24").alias("qpv_code"))
        .distinct()
    )
    located = sites.where("address_key IS NOT NULL").join(codes, "siret").distinct()
    # A site with several codes counts once, through its smallest code.
    per_site = Window.partitionBy("siret")
    votes = located.withColumn("is_first", F.col("qpv_code") == F.min("qpv_code").over(per_site))
    per_code = votes.groupBy("address_key", "qpv_code").agg(
        F.count("*").alias("agreeing"), F.count_if("is_first").alias("sites")
    )
    evidence = aggregate_for_join(
        per_code,
        ["address_key"],
        F.sum("sites").alias("sites"),
        F.min(F.struct((-F.col("agreeing")).alias("minus_agreeing"), "qpv_code")).alias("best"),
    )
    unlocated = sites.join(geolocations.select("siret"), "siret", "left_anti")
    return unlocated.join(evidence, "address_key", "left").select(
        "siret",
        F.col("best.qpv_code").alias("qpv_code"),
        F.when(F.col("best").isNotNull(), fx.has_zone_code("best.qpv_code")).alias("is_qpv"),
        F.coalesce("sites", F.lit(0)).cast("bigint").alias("evidence_sites"),
        F.coalesce(-F.col("best.minus_agreeing"), F.lit(0)).cast("bigint").alias("agreeing_sites"),
    )


def _first_two_owners(openings: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the earliest opening, and the earliest of any other legal unit.

    Whoever closed a site there, one of the two belongs to somebody else.
    """
    per_owner = openings.groupBy(*keys, "siren").agg(F.min(F.struct("opened_on", "siret")).alias("opening"))
    order = Window.partitionBy(*keys).orderBy("opening")
    return (
        per_owner.withColumn("place", F.row_number().over(order))
        .where("place <= 2")
        .select(*keys, "siren", "opening.opened_on", "opening.siret", "place")
    )


def site_successions(establishments: DataFrame, within_days: int = SUCCESSION_DAYS) -> DataFrame:
    """Closed sites that another legal unit took over: same address, same
    activity, opened from the closure date to ``within_days`` later.

    Openings are reduced to two per place and day, then looked up once per
    place and closure date; closed sites finally join those two rows.
    """
    place = ["address_key", "activity"]
    sites = establishments.select(
        "siret",
        "siren",
        site_address().alias("address_key"),
        F.col("activitePrincipaleEtablissement").alias("activity"),
        fx.lenient_date("dateCreationEtablissement").alias("opened_on"),
        fx.closure_date("etatAdministratifEtablissement", "dateDebut").alias("closed_on"),
    ).where("address_key IS NOT NULL AND activity IS NOT NULL")

    period = F.floor(F.unix_date("opened_on") / (within_days + 1))
    openings = (
        _first_two_owners(
            sites.where("opened_on IS NOT NULL").withColumn("day", F.col("opened_on")), [*place, "day"]
        )
        .withColumn("period", period)
        .drop("day", "place")
    )
    closed = sites.where("closed_on IS NOT NULL").select("siret", "siren", *place, "closed_on")
    first_period = F.floor(F.unix_date("closed_on") / (within_days + 1))
    closures = (
        closed.select(*place, "closed_on")
        .distinct()
        .withColumn("period", F.explode(F.array(first_period, first_period + 1)))
    )
    following = closures.join(openings, [*place, "period"]).where(
        F.col("opened_on").between(F.col("closed_on"), F.date_add("closed_on", within_days))
    )
    two = _first_two_owners(following, [*place, "closed_on"])
    opening = F.struct("siren", "siret", "opened_on")
    successors = aggregate_for_join(
        two,
        [*place, "closed_on"],
        F.min_by(opening, "place").alias("first"),
        F.max_by(opening, "place").alias("second"),
    )
    found = closed.join(successors, [*place, "closed_on"]).withColumn(
        "successor", F.when(F.col("first.siren") != F.col("siren"), F.col("first")).otherwise(F.col("second"))
    )
    return found.where(F.col("successor.siren") != F.col("siren")).select(
        "siret",
        "closed_on",
        F.col("successor.siret").alias("successor_siret"),
        F.col("successor.opened_on").alias("opened_on"),
    )
