"""Register reports: counts per department, zone, legal unit and address.

All reports are aggregations over the establishment and geolocation tables.
Aggregates are partial (combined in each task before the shuffle), so a
department, zone or legal unit holding a large share of all sites moves only
one pre-aggregated row per task. Distinct counts are computed by first
reducing to distinct pairs, which also combine before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.operators.relational import bounded_broadcast, label_or_code, rank_with_ties
from etabflow.plans.addresses import site_address
from etabflow.session import shared_dir

METROPOLITAN_EPSG = "2154"


def zone_memberships(geolocations: DataFrame) -> DataFrame:
    """Distinct ``(siret, qpv_code)``: a site lies in zone z when one of its
    geolocation rows is in the mainland projection and flags zone z."""
    return (
        geolocations.where(
            (F.col("epsg") == METROPOLITAN_EPSG) & fx.has_zone_code("plg_qp24")
        )
        .select("siret", F.col("plg_qp24").alias("qpv_code"))
        .distinct()
    )


def site_facts(establishments: DataFrame) -> DataFrame:
    """Per establishment: keys, department and state flags used by reports."""
    return establishments.select(
        "siret",
        "siren",
        fx.department_of_postcode("codePostalEtablissement").alias("departement"),
        fx.is_active("etatAdministratifEtablissement").alias("active"),
        F.coalesce(F.col("etatAdministratifEtablissement") == "F", F.lit(False)).alias("closed"),
        F.coalesce(F.col("etablissementSiege"), F.lit(False)).alias("head_office"),
        F.col("etablissementSiege").isNull().alias("null_flag"),
    )


def _count_if(c) -> F.Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")


def department_overview(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    sites = site_facts(establishments)
    in_zone = zone_memberships(geolocations).select("siret").distinct().withColumn("_z", F.lit(True))
    joined = sites.join(in_zone, "siret", "left")
    return joined.groupBy("departement").agg(
        F.count(F.lit(1)).alias("sites"),
        _count_if(F.col("active")).alias("active"),
        _count_if(F.col("closed")).alias("closed"),
        _count_if(F.col("head_office")).alias("head_offices"),
        _count_if(F.col("_z").isNotNull()).alias("in_zone"),
    )


def zone_establishment_counts(
    establishments: DataFrame, geolocations: DataFrame, labels: DataFrame | None
) -> DataFrame:
    sites = site_facts(establishments).select("siret", "active", "head_office")
    members = zone_memberships(geolocations).join(sites, "siret", "inner")
    counts = members.groupBy("qpv_code").agg(
        F.count(F.lit(1)).alias("sites"),
        _count_if(F.col("active")).alias("active_sites"),
        _count_if(F.col("head_office")).alias("head_offices"),
    )
    return label_or_code(counts, labels).select(
        "qpv_code", "nom_qpv", "sites", "active_sites", "head_offices"
    )


def zone_sector_mix(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    active = establishments.where(fx.is_active("etatAdministratifEtablissement")).select(
        "siret", F.substring("activitePrincipaleEtablissement", 1, 2).alias("division")
    )
    members = zone_memberships(geolocations).join(active, "siret", "inner")
    return members.groupBy("qpv_code", "division").agg(F.count(F.lit(1)).alias("active_sites"))


def department_zone_ranking(
    establishments: DataFrame, geolocations: DataFrame, top: int = 10
) -> DataFrame:
    active = site_facts(establishments).where("active AND departement IS NOT NULL").select(
        "siret", "departement"
    )
    members = zone_memberships(geolocations).join(active, "siret", "inner")
    counts = members.groupBy("departement", "qpv_code").agg(
        F.count(F.lit(1)).alias("active_sites")
    )
    ranked = rank_with_ties(counts, "active_sites", "zone_rank", top, ["departement"])
    return ranked.select("departement", "qpv_code", "active_sites", "zone_rank")


def creations_by_year(establishments: DataFrame) -> DataFrame:
    df = establishments.select(
        fx.department_of_postcode("codePostalEtablissement").alias("departement"),
        F.year(fx.lenient_date("dateCreationEtablissement")).alias("creation_year"),
    )
    return df.groupBy("departement", "creation_year").agg(F.count(F.lit(1)).alias("sites"))


def closures_by_month(establishments: DataFrame) -> DataFrame:
    closed = establishments.select(
        fx.department_of_postcode("codePostalEtablissement").alias("departement"),
        fx.closure_date("etatAdministratifEtablissement", "dateDebut").alias("closed_on"),
    ).where(F.col("closed_on").isNotNull())
    return closed.groupBy(
        "departement", F.trunc("closed_on", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("closures"))


def survival_cohorts(establishments: DataFrame) -> DataFrame:
    df = establishments.select(
        F.year(fx.lenient_date("dateCreationEtablissement")).alias("creation_year"),
        fx.is_active("etatAdministratifEtablissement").alias("active"),
    ).where(F.col("creation_year").isNotNull())
    out = df.groupBy("creation_year").agg(
        F.count(F.lit(1)).alias("created"), _count_if(F.col("active")).alias("still_active")
    )
    return out.withColumn("active_share", F.col("still_active") / F.col("created"))


def establishment_ages(establishments: DataFrame, as_of: _dt.date) -> DataFrame:
    """``siret``, department and age in years (one decimal) per establishment."""
    return establishments.select(
        "siret",
        fx.department_of_postcode("codePostalEtablissement").alias("departement"),
        fx.age_in_years(
            fx.lenient_date("dateCreationEtablissement"),
            fx.closure_date("etatAdministratifEtablissement", "dateDebut"),
            as_of,
        ).alias("age"),
    )


# Age bands, lower bound included: (label, lower, upper).
AGE_BANDS = [
    ("0-1", 0, 1),
    ("1-3", 1, 3),
    ("3-5", 3, 5),
    ("5-10", 5, 10),
    ("10-20", 10, 20),
]


def age_band(age) -> F.Column:
    expr = F.when(age.isNull(), F.lit("unknown")).when(age < 0, F.lit("negative"))
    for label, lo, hi in AGE_BANDS:
        expr = expr.when((age >= lo) & (age < hi), F.lit(label))
    return expr.otherwise(F.lit("20+"))


def age_band_distribution(establishments: DataFrame, as_of: _dt.date) -> DataFrame:
    ages = establishment_ages(establishments, as_of)
    return ages.groupBy("departement", age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("sites")
    )


def geocoding_quality_mix(enriched: DataFrame) -> DataFrame:
    df = enriched.select(
        fx.department_of_postcode("code_postal").alias("departement"), "geocodage_qualite"
    )
    return df.groupBy("departement", "geocodage_qualite").agg(F.count(F.lit(1)).alias("row_count"))


def register_quality_scorecard(published: DataFrame) -> DataFrame:
    df = published.withColumn("departement", fx.department_of_postcode("code_postal"))
    return df.groupBy("departement").agg(
        F.count(F.lit(1)).alias("row_count"),
        _count_if(F.col("raison_sociale").isNull()).alias("null_name"),
        _count_if(F.col("age_entreprise").isNull()).alias("null_age"),
        _count_if(F.col("age_entreprise") < 0).alias("negative_age"),
        _count_if(F.col("adresse") == "").alias("empty_address"),
        _count_if(F.col("dateFermetureEtablissement").isNotNull()).alias("with_closure"),
        _count_if(F.col("is_qpv")).alias("in_zone"),
    )


def active_zone_establishments(published: DataFrame) -> DataFrame:
    rows = published.where(F.col("is_qpv") & (F.col("etatAdministratifEtablissement") == "A"))
    return rows.select("siret", "raison_sociale", "adresse", "qpv_code", "nom_qpv").distinct()


def legal_unit_site_counts(
    establishments: DataFrame, names: DataFrame, geolocations: DataFrame
) -> DataFrame:
    sites = site_facts(establishments)
    in_zone = zone_memberships(geolocations).select("siret").distinct().withColumn("_z", F.lit(True))
    per_site = sites.join(in_zone, "siret", "left")
    # Departments per legal unit are counted from distinct (siren, department)
    # pairs, reduced before the shuffle.
    departments = (
        per_site.where(F.col("departement").isNotNull())
        .select("siren", "departement")
        .distinct()
        .groupBy("siren")
        .agg(F.count(F.lit(1)).alias("departments"))
    )
    counts = per_site.groupBy("siren").agg(
        F.count(F.lit(1)).alias("sites"),
        _count_if(F.col("active")).alias("active_sites"),
        _count_if(F.col("_z").isNotNull()).alias("zone_sites"),
    )
    out = counts.join(departments, "siren", "left").join(names, "siren", "left")
    return out.select(
        "siren",
        "raison_sociale",
        "sites",
        "active_sites",
        F.coalesce(F.col("departments"), F.lit(0)).cast("bigint").alias("departments"),
        "zone_sites",
    )


def largest_networks(establishments: DataFrame, names: DataFrame, top: int = 100) -> DataFrame:
    active = establishments.where(fx.is_active("etatAdministratifEtablissement"))
    counts = active.groupBy("siren").agg(F.count(F.lit(1)).alias("active_sites"))
    shared_dir(establishments.sparkSession)
    ranked = rank_with_ties(counts, "active_sites", "network_rank", top).checkpoint()
    # A broadcast semi-join moves below the grouping of the names, so that only
    # the ranked legal units are grouped.
    named = names.join(bounded_broadcast(ranked.select("siren")), "siren", "left_semi")
    return ranked.join(named, "siren", "left").select(
        "siren", "raison_sociale", "active_sites", "network_rank"
    )


def multi_department_legal_units(establishments: DataFrame) -> DataFrame:
    pairs = (
        establishments.where(fx.is_active("etatAdministratifEtablissement"))
        .select("siren", fx.department_of_postcode("codePostalEtablissement").alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    # A legal unit covers at most one row per department, a bounded list.
    out = pairs.groupBy("siren").agg(F.array_sort(F.collect_list("d")).alias("departements"))
    return out.select(
        "siren", F.size("departements").cast("bigint").alias("department_count"), "departements"
    ).where(F.col("department_count") >= 2)


def active_address_keys(establishments: DataFrame) -> DataFrame:
    """``(siren, address_key)`` of active sites having a key."""
    return (
        establishments.where(fx.is_active("etatAdministratifEtablissement"))
        .select(
            "siren",
            site_address().alias("address_key"),
        )
        .where(F.col("address_key").isNotNull())
    )


def domiciliation_hubs(establishments: DataFrame, top: int = 20) -> DataFrame:
    pairs = active_address_keys(establishments).distinct()
    counts = pairs.groupBy("address_key").agg(F.count(F.lit(1)).alias("legal_units"))
    ranked = rank_with_ties(counts, "legal_units", "hub_rank", top)
    return ranked.select("address_key", "legal_units", "hub_rank")


def zone_creations_by_month(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Per priority zone and month of creation, the sites created there
    (creation dates parsed leniently; sites without one are left out)."""
    created = establishments.select(
        "siret",
        F.trunc(fx.lenient_date("dateCreationEtablissement"), "month").alias("month"),
    ).where(F.col("month").isNotNull())
    members = zone_memberships(geolocations).join(created, "siret", "inner")
    return members.groupBy("qpv_code", "month").agg(F.count(F.lit(1)).alias("created_sites"))


def zone_closure_rate_by_month(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Per priority zone and month with at least one closure: closures, sites
    active at the start of that month, and their ratio.

    Closures follow the closure-date rule (state exactly 'F', parsable period
    start). A site is active at the start of month m when it was created
    before m (parsable creation date) and not closed before m. That count is
    ``created before m`` minus ``created and closed before m``, both running
    sums over monthly buckets per zone, so no site is compared with months.
    """
    created = fx.lenient_date("dateCreationEtablissement")
    closed = fx.closure_date("etatAdministratifEtablissement", "dateDebut")
    sites = establishments.select(
        "siret",
        F.trunc(created, "month").alias("created_month"),
        F.trunc(closed, "month").alias("closed_month"),
        # Month from which a created and closed site no longer counts as open
        # (both dates needed: greatest() would skip a null closure).
        F.when(
            created.isNotNull() & closed.isNotNull(),
            F.trunc(F.greatest(created, closed), "month"),
        ).alias("gone_month"),
    )
    members = zone_memberships(geolocations).join(sites, "siret", "inner")
    opened = members.where(F.col("created_month").isNotNull()).groupBy(
        "qpv_code", F.col("created_month").alias("month")
    ).agg(F.count(F.lit(1)).alias("opened"))
    gone = members.where(F.col("gone_month").isNotNull()).groupBy(
        "qpv_code", F.col("gone_month").alias("month")
    ).agg(F.count(F.lit(1)).alias("gone"))
    closures = members.where(F.col("closed_month").isNotNull()).groupBy(
        "qpv_code", F.col("closed_month").alias("month")
    ).agg(F.count(F.lit(1)).alias("closures"))
    # Running sums over the (few) monthly buckets of each zone.
    events = (
        opened.join(gone, ["qpv_code", "month"], "full_outer")
        .join(closures, ["qpv_code", "month"], "full_outer")
        .fillna({"opened": 0, "gone": 0, "closures": 0})
    )
    before = Window.partitionBy("qpv_code").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    active = F.coalesce(F.sum(F.col("opened") - F.col("gone")).over(before), F.lit(0))
    out = events.withColumn("active_at_start", active.cast("bigint")).where(F.col("closures") > 0)
    return out.select(
        "qpv_code",
        "month",
        F.col("closures").cast("bigint").alias("closures"),
        "active_at_start",
        F.when(F.col("active_at_start") > 0, F.col("closures") / F.col("active_at_start")).alias(
            "closure_rate"
        ),
    )
