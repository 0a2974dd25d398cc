"""The enriched and published establishment register.

``enrich`` prepares the three register inputs, joins them and adds zone,
label and age columns (22 columns). ``publish`` tidies that into the 16
published columns. Both build one lazy Catalyst plan:

* the department filter on ``codePostalEtablissement`` and the projection
  and commune filters on geolocations reach the Parquet scans;
* legal units are reduced to one name per ``siren`` with a partial ``min``
  aggregate before the shuffle; the small deduplicated table is shuffled
  again for the join, which lets adaptive execution split a legal unit that
  owns a large share of all sites;
* the zone-label table (one row per zone, a fixed-size reference) is
  broadcast after its size is checked.

Join skew (a ``siren`` owning a large share of all sites) falls on the
streamed establishment side of the left joins, which adaptive execution
splits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow.operators.columns import conform, pad_missing, require_columns, tidy
from etabflow.operators.relational import (
    filter_equals,
    filter_prefix,
    label_or_code,
)

# The published columns, in order.
PUBLISHED_COLUMNS = [
    "siren",
    "siret",
    "type_etablissement",
    "raison_sociale",
    "code_postal",
    "ville",
    "adresse",
    "dateCreationEtablissement",
    "etatAdministratifEtablissement",
    "dateFermetureEtablissement",
    "age_entreprise",
    "is_qpv",
    "qpv_code",
    "nom_qpv",
    "qpv_qualite",
    "geocodage_qualite",
]

PUBLISHED_SCHEMA = (
    "siren string, siret string, type_etablissement string, raison_sociale string, "
    "code_postal string, ville string, adresse string, dateCreationEtablissement date, "
    "etatAdministratifEtablissement string, dateFermetureEtablissement date, "
    "age_entreprise double, is_qpv boolean, qpv_code string, nom_qpv string, "
    "qpv_qualite string, geocodage_qualite string"
)

# Columns the enriched register carries beyond the published ones.
ENRICHED_EXTRA_COLUMNS = [
    "dateDebut",
    "EPSG",
    "PLG_QP24",
    "QUALITE_QP24",
    "QUALITE_XY",
    "PLG_CODE_COMMUNE",
]

# Accepted spellings of each geolocation column, first match wins (exact case).
GEOLOCATION_SPELLINGS = {
    "siret": ("siret", "SIRET"),
    "EPSG": ("EPSG", "epsg"),
    "PLG_QP24": ("PLG_QP24", "plg_qp24"),
    "QUALITE_QP24": ("QUALITE_QP24", "qualite_qp24"),
    "QUALITE_XY": ("QUALITE_XY", "qualite_xy"),
    "PLG_CODE_COMMUNE": ("PLG_CODE_COMMUNE", "plg_code_commune"),
}

# Legacy names renamed before export.
LEGACY_RENAMES = {"date_fermeture": "dateFermetureEtablissement"}

# Technical columns removed before export when present (exact names).
EXPORT_DROPPED_COLUMNS = [
    "x",
    "y",
    "x_longitude",
    "y_latitude",
    "epsg",
    "plg_qp24",
    "qualite_qp24",
    "qualite_xy",
    "distance_precision",
    "plg_code_commune",
    "x_l93",
    "y_l93",
    "longitude",
    "latitude",
    "EPSG",
    "PLG_QP24",
    "QUALITE_QP24",
    "QUALITE_XY",
    "DISTANCE_PRECISION",
    "PLG_CODE_COMMUNE",
    "coordonnees_gps",
    "geocodage_distance_max_m",
    "dateDebut",
    "is_qpv_poly",
    "nom_qpv_poly",
]

LEGAL_UNIT_COLUMNS = ["siren", "denominationUniteLegale", "nomUniteLegale", "prenomUsuelUniteLegale"]
ESTABLISHMENT_COLUMNS = [
    "siren",
    "siret",
    "etablissementSiege",
    "codePostalEtablissement",
    "libelleCommuneEtablissement",
    "numeroVoieEtablissement",
    "libelleVoieEtablissement",
    "dateCreationEtablissement",
    "dateDebut",
    "etatAdministratifEtablissement",
]

METROPOLITAN_EPSG = "2154"


def legal_unit_names(legal_units: DataFrame) -> DataFrame:
    """One ``(siren, raison_sociale)`` per siren: the smallest non-null
    display name, null if the siren has none."""
    require_columns(legal_units, LEGAL_UNIT_COLUMNS, "legal units")
    named = legal_units.select(
        fx.as_text("siren").alias("siren"),
        fx.display_name(
            "denominationUniteLegale", "nomUniteLegale", "prenomUsuelUniteLegale"
        ).alias("raison_sociale"),
    )
    # Grouping also by the key's length (which changes nothing, the length
    # follows from the key) keeps the aggregate from being hash-partitioned on
    # siren alone. The join then shuffles the small deduplicated table by
    # siren itself, and only with that exchange right under the join can
    # adaptive execution split a legal unit owning a large share of all sites.
    deduped = named.groupBy("siren", F.length("siren").alias("_siren_length")).agg(
        F.min("raison_sociale").alias("raison_sociale")
    )
    return deduped.select("siren", "raison_sociale")


def establishment_fields(establishments: DataFrame, department: str | None) -> DataFrame:
    """Establishments of the department (all without one), with derived
    site type, address, parsed dates and closure date."""
    require_columns(establishments, ESTABLISHMENT_COLUMNS, "establishments")
    etab = filter_prefix(establishments, "codePostalEtablissement", department)
    return etab.select(
        fx.as_text("siren").alias("siren"),
        fx.as_text("siret").alias("siret"),
        fx.site_type("etablissementSiege").alias("type_etablissement"),
        fx.as_text("codePostalEtablissement").alias("code_postal"),
        fx.as_text("libelleCommuneEtablissement").alias("ville"),
        fx.one_line_address("numeroVoieEtablissement", "libelleVoieEtablissement").alias("adresse"),
        fx.lenient_date("dateCreationEtablissement").alias("dateCreationEtablissement"),
        fx.as_text("etatAdministratifEtablissement").alias("etatAdministratifEtablissement"),
        fx.closure_date("etatAdministratifEtablissement", "dateDebut").alias(
            "dateFermetureEtablissement"
        ),
        fx.lenient_date("dateDebut").alias("dateDebut"),
    )


def conform_geolocations(geolocations: DataFrame) -> tuple[DataFrame, dict[str, str | None]]:
    """Canonical text geolocation columns from whichever spelling exists.

    Fails before any job when no ``siret`` spelling is present.
    """
    return conform(geolocations, GEOLOCATION_SPELLINGS, required=["siret"], table="geolocations")


def counted_geolocations(
    geolocations: DataFrame, department: str | None, metropolitan_only: bool = True
) -> tuple[DataFrame, dict[str, str | None]]:
    """Geolocation rows that take part in the join: mainland projection when
    asked (and the column exists), commune in the department when one is set
    (and the column exists). Other rows are ignored; their sites stay."""
    geo, resolved = conform_geolocations(geolocations)
    if metropolitan_only and resolved["EPSG"]:
        geo = filter_equals(geo, "EPSG", METROPOLITAN_EPSG)
    if department and resolved["PLG_CODE_COMMUNE"]:
        geo = filter_prefix(geo, "PLG_CODE_COMMUNE", department)
    return geo, resolved


def attach_legal_units(sites: DataFrame, names: DataFrame) -> DataFrame:
    """Left join of sites to one name per legal unit; a site whose legal unit
    is missing keeps a null name.

    The name table (one small row per legal unit, see
    :func:`legal_unit_names`) reaches the join through its own exchange on
    ``siren``, so adaptive execution can split a legal unit owning a large
    share of all sites.
    """
    return sites.join(names, "siren", "left")


def attach_geolocation(sites: DataFrame, geolocations: DataFrame) -> DataFrame:
    """Left join of sites to their counted geolocation rows; duplicates
    multiply rows, a site without a row keeps null geolocation fields."""
    return sites.join(geolocations, "siret", "left")


# Zone columns of the published register and their types.
ZONE_COLUMN_TYPES = {
    "is_qpv": "boolean",
    "qpv_code": "string",
    "nom_qpv": "string",
    "qpv_qualite": "string",
    "geocodage_qualite": "string",
}


def add_zone_columns(
    df: DataFrame, labels: DataFrame | None, has_zone_code: bool
) -> DataFrame:
    """Zone flag, code, label and quality labels after the geolocation join.

    Without a zone-code column all five are typed nulls, keeping the schema.
    """
    if not has_zone_code:
        return pad_missing(df, ZONE_COLUMN_TYPES)
    zoned = df.withColumns({
        "is_qpv": fx.has_zone_code("PLG_QP24"),
        "qpv_code": F.col("PLG_QP24"),
        "qpv_qualite": fx.zone_quality("QUALITE_QP24"),
        "geocodage_qualite": fx.geocoding_quality("QUALITE_XY"),
    })
    return label_or_code(zoned, labels)


def enrich(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocations: DataFrame,
    labels: DataFrame | None = None,
    *,
    department: str | None = None,
    metropolitan_only: bool = True,
    as_of: _dt.date | None = None,
) -> DataFrame:
    """The enriched register: 16 published columns plus period start and the
    raw geolocation attributes (22 columns).

    ``labels`` is a one-row-per-code ``(qpv_code, nom_qpv)`` table or None
    (labels fall back to codes). ``as_of`` defaults to today, read once.
    One row per kept establishment and per counted geolocation row.
    """
    as_of = as_of or _dt.date.today()
    etab = establishment_fields(establishments, department)
    names = legal_unit_names(legal_units)
    geo, resolved = counted_geolocations(geolocations, department, metropolitan_only)

    joined = attach_geolocation(attach_legal_units(etab, names), geo)
    zoned = add_zone_columns(joined, labels, resolved["PLG_QP24"] is not None)
    aged = zoned.withColumn(
        "age_entreprise",
        fx.age_in_years("dateCreationEtablissement", "dateFermetureEtablissement", as_of),
    )
    return aged.select(*PUBLISHED_COLUMNS, *ENRICHED_EXTRA_COLUMNS)


def tidy_for_export(df: DataFrame) -> DataFrame:
    """Rename legacy columns, drop technical ones, published columns first."""
    return tidy(df, LEGACY_RENAMES, EXPORT_DROPPED_COLUMNS, PUBLISHED_COLUMNS)


def publish(enriched: DataFrame) -> DataFrame:
    """The 16 published columns of an enriched register."""
    return tidy_for_export(enriched)


def published_register(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocations: DataFrame,
    labels: DataFrame | None = None,
    *,
    department: str | None = None,
    metropolitan_only: bool = True,
    as_of: _dt.date | None = None,
) -> DataFrame:
    """``enrich`` then ``publish``."""
    return publish(
        enrich(
            establishments,
            legal_units,
            geolocations,
            labels,
            department=department,
            metropolitan_only=metropolitan_only,
            as_of=as_of,
        )
    )


#: Each department has one slice for so many shuffle partitions, so that a large
#: department is shared out and a task still writes few departments.
PARTITIONS_PER_SLICE = 64


def _by_area(df: DataFrame, code: str, siret: str, part: str) -> DataFrame:
    """``df`` shuffled by the new column ``part``: a number for the first two
    characters of ``code`` and a slice of the sirets."""
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_SLICE + 1
    number = F.hash(F.substring(code, 1, 2), F.pmod(F.xxhash64(siret), F.lit(slices)))
    return df.withColumn(part, number).repartition(part)


def departments(establishments: DataFrame) -> DataFrame:
    """The ``departement`` of each site in :func:`department_register`."""
    code = fx.raw_department_of_postcode(fx.as_text("codePostalEtablissement"))
    return establishments.select(code.alias("departement")).where("departement IS NOT NULL")


def department_register(
    establishments: DataFrame,
    legal_units: DataFrame,
    geolocations: DataFrame,
    labels: DataFrame | None = None,
    *,
    metropolitan_only: bool = True,
    as_of: _dt.date | None = None,
) -> DataFrame:
    """The published register of every department at once, as if run once
    per department, with a leading ``departement`` column.

    A site's department is the first two characters of its raw postcode
    (three for '97…'); sites whose postcode does not start with two digits are
    left out. A geolocation row counts when its commune code starts with the
    site's own department, so the per-department commune filter becomes one
    extra join condition instead of one run per department.

    The rows can be written as ``clustered`` (see
    :func:`etabflow.plans.export.write_by_department`): one shuffle then serves
    both the geolocation join and the write.
    """
    as_of = as_of or _dt.date.today()
    etab = establishment_fields(establishments, None)
    etab = etab.withColumn("departement", fx.raw_department_of_postcode("code_postal")).where(
        F.col("departement").isNotNull()
    )
    names = legal_unit_names(legal_units)
    geo, resolved = counted_geolocations(geolocations, None, metropolitan_only)
    geo = geo.withColumnRenamed("siret", "_geo_siret")
    cond = F.col("siret") == F.col("_geo_siret")
    sites = attach_legal_units(etab, names)
    if resolved["PLG_CODE_COMMUNE"]:
        sites = _by_area(sites, "departement", "siret", "_site_part")
        geo = _by_area(geo, "PLG_CODE_COMMUNE", "_geo_siret", "_geo_part")
        same_part = F.col("_site_part") == F.col("_geo_part")
        cond = same_part & cond & F.col("PLG_CODE_COMMUNE").startswith(F.col("departement"))
        joined = sites.join(geo, cond, "left")
    else:
        joined = _by_area(sites.join(geo, cond, "left"), "departement", "siret", "_site_part")
    zoned = add_zone_columns(joined, labels, resolved["PLG_QP24"] is not None)
    aged = zoned.withColumn(
        "age_entreprise",
        fx.age_in_years("dateCreationEtablissement", "dateFermetureEtablissement", as_of),
    )
    return aged.select("departement", *PUBLISHED_COLUMNS)

