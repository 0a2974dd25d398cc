"""Data-quality checks on the register inputs.

Orphan and missing-row checks are anti-joins; duplicate reports aggregate in
two levels (distinct rows first, then per key) so copies collapse in each
task before any shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.operators.relational import aggregate_for_join


def orphan_establishments(establishments: DataFrame, legal_units: DataFrame) -> DataFrame:
    # Repeated legal units collapse before the shuffle, and a legal unit with
    # very many sites can still be split.
    known = aggregate_for_join(legal_units, ["siren"], F.count(F.lit(1)).alias("copies")).select("siren")
    return establishments.select("siret", "siren").join(known, "siren", "left_anti").select("siret", "siren")


def orphan_geolocations(geolocations: DataFrame, establishments: DataFrame) -> DataFrame:
    orphans = geolocations.select("siret").join(
        establishments.select("siret"), "siret", "left_anti"
    )
    return orphans.groupBy("siret").agg(F.count(F.lit(1)).alias("geo_rows"))


def missing_geolocations(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    # Distinct sirets first, so copies of a geolocation row never reach the
    # anti join's (unsplittable) right side.
    return establishments.select(
        "siret", "codePostalEtablissement", "etatAdministratifEtablissement"
    ).join(geolocations.select("siret").distinct(), "siret", "left_anti")


def duplicate_geolocation_report(geolocations: DataFrame) -> DataFrame:
    """Sirets with two or more rows, their distinct zone codes, and whether
    all their rows are identical (nulls equal)."""
    distinct_rows = geolocations.groupBy(*geolocations.columns).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_siret = distinct_rows.groupBy("siret").agg(
        F.sum("_n").cast("bigint").alias("geo_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("plg_qp24").alias("zone_codes"),
    )
    return per_siret.where(F.col("geo_rows") >= 2).select(
        "siret", "geo_rows", "zone_codes", (F.col("_distinct_rows") == 1).alias("identical")
    )


def conflicting_legal_unit_duplicates(legal_units: DataFrame) -> DataFrame:
    named = legal_units.select(
        "siren",
        fx.display_name(
            "denominationUniteLegale", "nomUniteLegale", "prenomUsuelUniteLegale"
        ).alias("name"),
    )
    per_name = named.groupBy("siren", "name").agg(F.count(F.lit(1)).alias("_n"))
    out = per_name.groupBy("siren").agg(
        F.sum("_n").cast("bigint").alias("unit_rows"),
        F.count("name").alias("distinct_names"),
        F.min("name").alias("kept_name"),
    )
    return out.where(F.col("unit_rows") >= 2)


def postcode_commune_mismatch(establishments: DataFrame, geolocations: DataFrame) -> DataFrame:
    etab = establishments.where(F.col("codePostalEtablissement").isNotNull()).select(
        "siret", "codePostalEtablissement"
    )
    geo = geolocations.where(F.col("plg_code_commune").isNotNull()).select(
        "siret", "plg_code_commune"
    ).distinct()
    pairs = etab.join(geo, "siret", "inner")
    return pairs.where(
        F.substring("plg_code_commune", 1, 2) != F.substring("codePostalEtablissement", 1, 2)
    ).select("siret", "codePostalEtablissement", "plg_code_commune")


def unmapped_zone_codes(geolocations: DataFrame, zone_labels: DataFrame) -> DataFrame:
    flagged = geolocations.where(fx.has_zone_code("plg_qp24")).select(
        "siret", F.col("plg_qp24").alias("qpv_code")
    )
    known = zone_labels.where(F.col("code_qp").isNotNull()).select(
        F.col("code_qp").alias("qpv_code")
    ).distinct()
    unknown = flagged.join(known, "qpv_code", "left_anti")
    per_site = unknown.groupBy("qpv_code", "siret").agg(F.count(F.lit(1)).alias("_n"))
    return per_site.groupBy("qpv_code").agg(
        F.sum("_n").cast("bigint").alias("geo_rows"), F.count(F.lit(1)).alias("sites")
    )


def conflicting_zone_labels(zone_labels: DataFrame) -> DataFrame:
    pairs = (
        zone_labels.where(F.col("code_qp").isNotNull() & F.col("lib_qp").isNotNull())
        .select(F.col("code_qp").alias("qpv_code"), F.col("lib_qp").alias("label"))
        .distinct()
    )
    out = pairs.groupBy("qpv_code").agg(F.array_sort(F.collect_list("label")).alias("labels"))
    return out.where(F.size("labels") >= 2)


# Establishment date columns checked by the quarantine.
DATE_COLUMNS = ["dateCreationEtablissement", "dateDebut"]


def invalid_date_quarantine(establishments: DataFrame) -> DataFrame:
    """One row per establishment and date column holding a non-null value
    that is not a valid date."""
    parts = [
        establishments.select(
            "siret",
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("raw_value"),
        ).where(F.col(c).isNotNull() & fx.lenient_date(c).isNull())
        for c in DATE_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head_office_consistency(establishments: DataFrame) -> DataFrame:
    out = establishments.groupBy("siren").agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum(F.when(F.col("etablissementSiege"), 1).otherwise(0)).cast("bigint").alias("head_offices"),
        F.sum(F.when(F.col("etablissementSiege").isNull(), 1).otherwise(0)).cast("bigint").alias(
            "null_flags"
        ),
    )
    return out.where(F.col("head_offices") != 1)


# Validation rules: (reason, failure test, tested value).
def _validation_rules():
    siren, siret = F.col("siren"), F.col("siret")
    state, postcode = F.col("etatAdministratifEtablissement"), F.col("codePostalEtablissement")
    siret_is_14 = fx.ascii_digits(siret, 14)
    return [
        ("siren_format", ~fx.ascii_digits(siren, 9), siren),
        ("siret_format", ~siret_is_14, siret),
        ("siret_prefix", ~F.coalesce(F.substring(siret, 1, 9) == siren, F.lit(False)), siret),
        ("siret_check_digit", siret_is_14 & ~fx.luhn_valid(siret, 14), siret),
        ("state", ~F.coalesce(state.isin("A", "F"), F.lit(False)), state),
        ("postcode", ~fx.ascii_digits(postcode, 5), postcode),
    ]


REQUIRED_FOR_VALIDATION = [
    "siren", "siret", "etatAdministratifEtablissement", "codePostalEtablissement"
]


def validation_failures(establishments: DataFrame) -> DataFrame:
    """One row per establishment row and failed rule: ``(siret, reason, value)``.

    Only rows that fail a rule are expanded into one entry per rule.
    """
    rules = _validation_rules()
    checks = F.array(*[
        F.struct(F.lit(reason).alias("reason"), value.cast("string").alias("value"),
                 failed.alias("failed"))
        for reason, failed, value in rules
    ])
    return (
        establishments.where(reduce(or_, (failed for _, failed, _ in rules)))
        .select("siret", F.inline(checks))
        .where(F.col("failed"))
        .select("siret", "reason", "value")
    )


def validation_passes(establishments: DataFrame) -> DataFrame:
    """Establishment rows failing no rule, unchanged."""
    ok = None
    for _, failed, _ in _validation_rules():
        ok = ~failed if ok is None else ok & ~failed
    return establishments.where(ok)
