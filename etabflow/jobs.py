"""Named jobs: one ``(spark, base_dir)`` entry point per job.

``base_dir`` is a folder holding the register tables as ``<table>.parquet``.
Jobs that write files put them under a fresh folder inside the session's
shared checkpoint folder (see :mod:`etabflow.session`) and return what they
read back. Dated results use :data:`REFERENCE_DATE` so that reruns over the
same inputs give identical answers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etabflow import functions as fx
from etabflow import tables
from etabflow.functions.text import normalized_legal_name
from etabflow.operators.columns import project, require_columns
from etabflow.operators.graph import connected_components
from etabflow.operators.relational import aggregate_for_join, filter_equals, filter_prefix, label_or_code, smallest_per_key
from etabflow.plans import addresses as adr
from etabflow.plans import bitemporal as bt
from etabflow.plans import changes as chg
from etabflow.plans import clusters as cl
from etabflow.plans import combinations as cb
from etabflow.plans import disclosure as dc
from etabflow.plans import documents as doc
from etabflow.plans import export as ex
from etabflow.plans import models as ml
from etabflow.plans import overlaps as ov
from etabflow.plans import quality as qa
from etabflow.plans import register as reg
from etabflow.plans import releases as rel
from etabflow.plans import reports as rep
from etabflow.plans import sketches as sk
from etabflow.plans import survival as sv
from etabflow.plans import zones as zn
from etabflow.session import new_work_path, shared_dir
from etabflow.sources import labels as lab
from etabflow.sources.files import read_excel_csv, write_excel_csv, write_parquet
from etabflow.streaming import archive as ar
from etabflow.streaming import changes as st

# Default department of the published register.
DEFAULT_DEPARTMENT = "78"
# Reference date for ages in scheduled runs.
REFERENCE_DATE = _dt.date(2026, 1, 1)
# Run time used by the dual-export job for its output names.
DUAL_EXPORT_RUN_AT = _dt.datetime(2026, 1, 1, 9, 30)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return tables.read(spark, base_dir, name)


def _etab(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, tables.ESTABLISHMENTS)


def _geo(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, tables.GEOLOCATIONS)


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, tables.ESTABLISHMENT_CHANGES)


def _names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.legal_unit_names(_t(spark, base_dir, tables.LEGAL_UNITS))


def zone_label_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per zone code from the prepared zone-label table."""
    labels = _t(spark, base_dir, tables.ZONE_LABELS)
    pairs = labels.select(
        F.col("code_qp").cast("string").alias("qpv_code"),
        F.col("lib_qp").cast("string").alias("nom_qpv"),
    )
    return smallest_per_key(pairs, "qpv_code", "nom_qpv", drop_null_keys=True)


def register_inputs(spark: SparkSession, base_dir: str):
    """Establishments, legal units, geolocations and one label per zone code."""
    return (
        _t(spark, base_dir, tables.ESTABLISHMENTS),
        _t(spark, base_dir, tables.LEGAL_UNITS),
        _t(spark, base_dir, tables.GEOLOCATIONS),
        zone_label_table(spark, base_dir),
    )


# --- the register -----------------------------------------------------------


def build_published_register(
    spark: SparkSession,
    base_dir: str,
    department: str | None = DEFAULT_DEPARTMENT,
    metropolitan_only: bool = True,
    as_of: _dt.date = REFERENCE_DATE,
    geolocations: DataFrame | None = None,
) -> DataFrame:
    """The published register as a lazy plan (nothing written)."""
    etab, ul, geo, labels = register_inputs(spark, base_dir)
    return reg.published_register(
        etab,
        ul,
        geolocations if geolocations is not None else geo,
        labels,
        department=department,
        metropolitan_only=metropolitan_only,
        as_of=as_of,
    )


def published_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department 78's published register, written as Parquet and spreadsheet
    CSV under a run-stamped name; returns the Parquet read back."""
    df = build_published_register(spark, base_dir)
    paths = ex.export(df, new_work_path(spark, "published"), DEFAULT_DEPARTMENT, _dt.datetime.now())
    return spark.read.parquet(paths.parquet)


def national_published_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published register of the whole country (no department), written
    under the 'FRANCE' name; returns the Parquet read back."""
    df = build_published_register(spark, base_dir, department=None)
    paths = ex.export(df, new_work_path(spark, "published"), None, _dt.datetime.now())
    return spark.read.parquet(paths.parquet)


def enriched_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """The national enriched register (22 columns), metropolitan only."""
    etab, ul, geo, labels = register_inputs(spark, base_dir)
    return reg.enrich(etab, ul, geo, labels, department=None, as_of=REFERENCE_DATE)


def department_partitioned_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every department's published register, written partitioned by
    department in one job; returns the data set read back."""
    etab, ul, geo, labels = register_inputs(spark, base_dir)
    df = reg.department_register(etab, ul, geo, labels, as_of=REFERENCE_DATE)
    path = new_work_path(spark, "by-department")
    ex.write_by_department(df, path, clustered=True)
    return ex.read_by_department(spark, path, "departement string, " + reg.PUBLISHED_SCHEMA)


def resumable_register_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Department-partitioned export that resumes after a stop; returns the
    completed data set. Give the same ``path`` again to resume a stopped run."""
    etab, ul, geo, labels = register_inputs(spark, base_dir)
    df = reg.department_register(etab, ul, geo, labels, as_of=REFERENCE_DATE)
    path = path or new_work_path(spark, "resumable")
    ex.resumable_department_export(df, path, clustered=True, departments=reg.departments(etab))
    return ex.read_department_export(spark, path, "departement string, " + reg.PUBLISHED_SCHEMA)


def dual_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department 78's register written to both formats for a fixed run time;
    one row per format with the rows read back."""
    df = build_published_register(spark, base_dir)
    paths = ex.export(df, new_work_path(spark, "dual"), DEFAULT_DEPARTMENT, DUAL_EXPORT_RUN_AT)
    return ex.export_report(spark, paths, reg.PUBLISHED_SCHEMA)


def excel_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department 78's register as spreadsheet CSV, read back losslessly."""
    df = build_published_register(spark, base_dir)
    path = new_work_path(spark, "excel") + "/register.csv"
    write_excel_csv(df, path)
    return read_excel_csv(spark, path, reg.PUBLISHED_SCHEMA)


def parquet_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department 78's register as Snappy Parquet, read back."""
    df = build_published_register(spark, base_dir)
    path = new_work_path(spark, "parquet") + "/register.parquet"
    write_parquet(df, path)
    return spark.read.parquet(path)


# --- register steps ---------------------------------------------------------


def parquet_scan_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifying and location columns of establishments, as text."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS)
    mapping = {
        "siren": "siren",
        "siret": "siret",
        "code_postal": "codePostalEtablissement",
        "ville": "libelleCommuneEtablissement",
    }
    return project(etab, mapping, as_text=True)


def geoloc_schema_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geolocations with canonical text columns, whatever their spelling."""
    geo, _ = reg.conform_geolocations(_t(spark, base_dir, tables.GEOLOCATIONS))
    return geo


def postcode_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments whose raw postcode starts with the department."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS)
    return filter_prefix(etab, "codePostalEtablissement", DEFAULT_DEPARTMENT).select(
        "siret", "codePostalEtablissement"
    )


def metropolitan_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geolocations in the mainland projection."""
    geo = _t(spark, base_dir, tables.GEOLOCATIONS)
    return filter_equals(geo, "epsg", reg.METROPOLITAN_EPSG).select("siret", "epsg", "plg_qp24")


def commune_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geolocations whose commune code starts with the department."""
    geo = _t(spark, base_dir, tables.GEOLOCATIONS)
    return filter_prefix(geo, "plg_code_commune", DEFAULT_DEPARTMENT).select(
        "siret", "plg_code_commune", "plg_qp24"
    )


def display_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display name of every legal-unit row."""
    ul = _t(spark, base_dir, tables.LEGAL_UNITS)
    return ul.select(
        fx.as_text("siren").alias("siren"),
        fx.display_name(
            "denominationUniteLegale", "nomUniteLegale", "prenomUsuelUniteLegale"
        ).alias("raison_sociale"),
    )


def site_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each establishment labelled head office ('Siège') or site ('Établissement')."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS)
    return etab.select("siret", fx.site_type("etablissementSiege").alias("type_etablissement"))


def establishment_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each establishment's one-line address (number and street, outer white space removed)."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS)
    return etab.select(
        "siret",
        fx.one_line_address("numeroVoieEtablissement", "libelleVoieEtablissement").alias("adresse"),
    )


def lenient_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation and period-start dates parsed leniently; anything not a real date is null."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS)
    return etab.select(
        "siret",
        fx.lenient_date("dateCreationEtablissement").alias("dateCreationEtablissement"),
        fx.lenient_date("dateDebut").alias("dateDebut"),
    )


def closure_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closure date: the parsed period start of sites whose state is exactly 'F'."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS)
    return etab.select(
        "siret",
        fx.closure_date("etatAdministratifEtablissement", "dateDebut").alias(
            "dateFermetureEtablissement"
        ),
    )


def establishment_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age in years (one decimal) at closure, or at the reference date."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS)
    return etab.select(
        "siret",
        fx.age_in_years(
            fx.lenient_date("dateCreationEtablissement"),
            fx.closure_date("etatAdministratifEtablissement", "dateDebut"),
            REFERENCE_DATE,
        ).alias("age_entreprise"),
    )


def zone_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each geolocation row lies in a priority zone, with its raw zone code."""
    geo = _t(spark, base_dir, tables.GEOLOCATIONS)
    return geo.select(
        "siret", fx.has_zone_code("plg_qp24").alias("is_qpv"), F.col("plg_qp24").alias("qpv_code")
    )


def quality_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone-assignment and geocoding quality codes decoded into labels."""
    geo = _t(spark, base_dir, tables.GEOLOCATIONS)
    return geo.select(
        "siret",
        fx.zone_quality("qualite_qp24").alias("qpv_qualite"),
        fx.geocoding_quality("qualite_xy").alias("geocodage_qualite"),
    )


def dedupe_legal_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """One display name per legal unit: the smallest non-null one."""
    return reg.legal_unit_names(_t(spark, base_dir, tables.LEGAL_UNITS))


def dedupe_zone_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One label per zone code: the smallest non-null one."""
    return zone_label_table(spark, base_dir)


def join_legal_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department 78's establishments with their legal unit's name."""
    etab = filter_prefix(
        _t(spark, base_dir, tables.ESTABLISHMENTS), "codePostalEtablissement", DEFAULT_DEPARTMENT
    ).select(
        fx.as_text("siren").alias("siren"),
        fx.as_text("siret").alias("siret"),
        fx.as_text("codePostalEtablissement").alias("code_postal"),
    )
    names = reg.legal_unit_names(_t(spark, base_dir, tables.LEGAL_UNITS))
    return etab.join(names, "siren", "left").select("siren", "siret", "code_postal", "raison_sociale")


def join_geolocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every establishment with its raw geolocation rows (none: nulls)."""
    etab = _t(spark, base_dir, tables.ESTABLISHMENTS).select("siret", "siren")
    geo = _t(spark, base_dir, tables.GEOLOCATIONS).select(
        "siret", "epsg", "plg_qp24", "qualite_qp24", "qualite_xy", "plg_code_commune"
    )
    return etab.join(geo, "siret", "left")


def _distinct_zone_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    geo = _t(spark, base_dir, tables.GEOLOCATIONS)
    return geo.select(F.col("plg_qp24").alias("qpv_code")).where("qpv_code IS NOT NULL").distinct()


def zone_label_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each zone code used in geolocations with its label, else the code."""
    return label_or_code(_distinct_zone_codes(spark, base_dir), zone_label_table(spark, base_dir))


def zone_label_fallback_for_file(spark: SparkSession, base_dir: str, file_name: str) -> DataFrame:
    """Zone codes labelled from one raw label file, falling back to the code
    when that file is unusable or absent."""
    lines = _t(spark, base_dir, tables.ZONE_LABEL_FILES)
    labels = lab.labels_for_file(lines, file_name)
    return label_or_code(_distinct_zone_codes(spark, base_dir), labels)


def zone_label_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One code-to-label table per raw label file."""
    return lab.labels_from_lines(_t(spark, base_dir, tables.ZONE_LABEL_FILES))


def label_header_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label file, the code and label headers and whether it is usable."""
    res = lab.label_header_resolution(_t(spark, base_dir, tables.ZONE_LABEL_FILES))
    return res.select("file_name", "code_header", "label_header", "usable")


def zone_labels_from_geojson(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone labels from the zone features, written as a code_qp,lib_qp CSV
    for later runs; returns the labels read back from that CSV."""
    labels = lab.labels_from_features(_t(spark, base_dir, tables.ZONE_FEATURES))
    path = new_work_path(spark, "zone-labels") + "/qpv_codelib.csv"
    lab.write_label_csv(labels, path)
    return lab.read_label_csv(spark, path)


# --- reports ----------------------------------------------------------------

def department_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department: sites, active, closed, head offices and sites in a zone."""
    return rep.department_overview(_etab(spark, base_dir), _geo(spark, base_dir))


def zone_establishment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per priority zone: its sites, active sites and head offices, with its label."""
    return rep.zone_establishment_counts(
        _etab(spark, base_dir), _geo(spark, base_dir), zone_label_table(spark, base_dir)
    )


def zone_sector_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per priority zone and activity division: active sites located there."""
    return rep.zone_sector_mix(_etab(spark, base_dir), _geo(spark, base_dir))


def department_zone_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department, the ten zones with most active sites (ties kept)."""
    return rep.department_zone_ranking(_etab(spark, base_dir), _geo(spark, base_dir))


def zone_creations_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites created per priority zone and month of creation."""
    return rep.zone_creations_by_month(_etab(spark, base_dir), _geo(spark, base_dir))


def zone_closure_rate_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per priority zone and closure month: closures, sites active at the
    start of the month, and the closure rate."""
    return rep.zone_closure_rate_by_month(_etab(spark, base_dir), _geo(spark, base_dir))


def creations_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishment creations per department and creation year."""
    return rep.creations_by_year(_etab(spark, base_dir))


def closures_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishment closures per department and closure month."""
    return rep.closures_by_month(_etab(spark, base_dir))


def survival_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation-year cohort: sites created and the share still active."""
    return rep.survival_cohorts(_etab(spark, base_dir))


def age_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites per department and age band."""
    return rep.age_band_distribution(_etab(spark, base_dir), REFERENCE_DATE)


def geocoding_quality_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the national enriched register per department and geocoding quality."""
    return rep.geocoding_quality_mix(enriched_register(spark, base_dir))


def register_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department, control totals of the national published register."""
    return rep.register_quality_scorecard(
        build_published_register(spark, base_dir, department=None)
    )


def active_zone_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sourcing list: department 78's active sites in a priority zone."""
    return rep.active_zone_establishments(build_published_register(spark, base_dir))


def legal_unit_site_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per legal unit: sites, active sites, departments covered, sites in a zone."""
    return rep.legal_unit_site_counts(
        _etab(spark, base_dir), _names(spark, base_dir), _geo(spark, base_dir)
    )


def largest_networks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred legal units with most active sites (ties kept)."""
    return rep.largest_networks(_etab(spark, base_dir), _names(spark, base_dir))


def multi_department_legal_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legal units with active sites in two or more departments."""
    return rep.multi_department_legal_units(_etab(spark, base_dir))


def domiciliation_hubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty addresses hosting most legal units through active sites (ties kept)."""
    return rep.domiciliation_hubs(_etab(spark, base_dir))


# --- quality ----------------------------------------------------------------


def orphan_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments whose legal unit is missing from the legal-unit table."""
    return qa.orphan_establishments(_etab(spark, base_dir), _t(spark, base_dir, tables.LEGAL_UNITS))


def orphan_geolocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geolocated sirets matching no establishment, with their row counts."""
    return qa.orphan_geolocations(_geo(spark, base_dir), _etab(spark, base_dir))


def missing_geolocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments without any geolocation row."""
    return qa.missing_geolocations(_etab(spark, base_dir), _geo(spark, base_dir))


def duplicate_geolocation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sirets with several geolocation rows, their zone codes and whether the rows agree."""
    return qa.duplicate_geolocation_report(_geo(spark, base_dir))


def conflicting_legal_unit_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated sirens, how many names they carry and the one kept."""
    return qa.conflicting_legal_unit_duplicates(_t(spark, base_dir, tables.LEGAL_UNITS))


def postcode_commune_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites whose geolocated commune lies outside their postcode's department."""
    return qa.postcode_commune_mismatch(_etab(spark, base_dir), _geo(spark, base_dir))


def unmapped_zone_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone codes used by geolocations but unknown to the label table."""
    return qa.unmapped_zone_codes(_geo(spark, base_dir), _t(spark, base_dir, tables.ZONE_LABELS))


def conflicting_zone_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone codes given several different labels."""
    return qa.conflicting_zone_labels(_t(spark, base_dir, tables.ZONE_LABELS))


def invalid_date_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid date values, written as a quarantine table and read back."""
    path = new_work_path(spark, "date-quarantine")
    write_parquet(qa.invalid_date_quarantine(_etab(spark, base_dir)), path)
    return spark.read.parquet(path)


def head_office_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legal units without exactly one head office."""
    return qa.head_office_consistency(_etab(spark, base_dir))


def register_input_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate establishments on ingest: failing rows go to a quarantine
    table with their reasons, passing rows to the accepted table unchanged.
    Returns the quarantine table read back."""
    etab = _etab(spark, base_dir)
    require_columns(etab, qa.REQUIRED_FOR_VALIDATION, "establishments")
    base = new_work_path(spark, "validation")
    write_parquet(qa.validation_failures(etab), f"{base}/quarantine")
    write_parquet(qa.validation_passes(etab), f"{base}/accepted")
    return spark.read.parquet(f"{base}/quarantine")


# --- change feed ------------------------------------------------------------

# Instant at which the state-as-of job reads the register.
STATE_AS_OF_INSTANT = _dt.datetime(2026, 12, 15, 0, 0, 0, tzinfo=_dt.timezone.utc)


def change_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed with messages delivered twice kept once."""
    return chg.dedupe_feed(_changes(spark, base_dir))


def daily_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages and sites per day of change and kind."""
    return chg.daily_change_counts(_changes(spark, base_dir))


def monthly_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages and sites per department and kind of change."""
    return chg.monthly_change_summary(_changes(spark, base_dir))


def zone_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages and sites of the change feed per priority zone and kind."""
    zone_sites = rep.zone_memberships(_geo(spark, base_dir))
    return chg.zone_change_summary(_changes(spark, base_dir), zone_sites)


def establishment_history_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of each site's states, one per message."""
    return chg.history_intervals(_changes(spark, base_dir))


HISTORY_EXPORT_SCHEMA = (
    "valid_month string, siret string, change_id bigint, valid_from timestamp, "
    "valid_to timestamp, is_current boolean, etatAdministratifEtablissement string, "
    "codePostalEtablissement string"
)


def establishment_history_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals written as a history table partitioned by the UTC
    month ('yyyy-MM') of their start; returns the table read back."""
    intervals = chg.history_intervals(_changes(spark, base_dir))
    table = intervals.withColumn(
        "valid_month", F.date_format(fx.utc_day("valid_from"), "yyyy-MM")
    )
    path = new_work_path(spark, "history")
    (
        table.hint("rebalance", "valid_month")
        .write.option("compression", "snappy")
        .partitionBy("valid_month")
        .parquet(path)
    )
    back = spark.read.schema(HISTORY_EXPORT_SCHEMA).option("basePath", path).parquet(path)
    return back.select(*[c.split()[0] for c in HISTORY_EXPORT_SCHEMA.split(", ")])


def register_as_known_on(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of every site on two time axes, when its states held and when
    the register said so, written as a table; returns the table read back."""
    path = new_work_path(spark, "known-history")
    write_parquet(bt.known_history(_etab(spark, base_dir), _changes(spark, base_dir)), path)
    return spark.read.parquet(path)


def establishment_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every site's state as valid at a past instant, from stock and feed."""
    return chg.state_as_of(_etab(spark, base_dir), _changes(spark, base_dir), STATE_AS_OF_INSTANT)


def merged_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Establishments merged with the change feed (lazy plan)."""
    return chg.upsert_establishments(_etab(spark, base_dir), _changes(spark, base_dir))


def establishment_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the change feed into the stock, write the merged table and
    return it read back."""
    path = new_work_path(spark, "establishments-merged")
    write_parquet(merged_establishments(spark, base_dir), path)
    return spark.read.parquet(path)


# --- sketches, samples, names, networks --------------------------------------

# Seed and fraction of the audit sample.
SAMPLE_SEED = 20260101
SAMPLE_FRACTION = 0.01


def approx_distinct_legal_units_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct legal units with active sites per department (HyperLogLog)."""
    return sk.approx_distinct_legal_units(_etab(spark, base_dir))


def approx_age_quantiles_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of site age per department."""
    return sk.approx_age_quantiles(_etab(spark, base_dir), REFERENCE_DATE)


def approx_top_communes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty communes holding most active sites."""
    return sk.top_communes(_etab(spark, base_dir))


def stratified_register_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable one-percent sample of the national register per department."""
    sample = sk.register_sample(*register_inputs(spark, base_dir), REFERENCE_DATE, SAMPLE_FRACTION, SAMPLE_SEED)
    return sample.select(fx.department_of_postcode("code_postal").alias("departement"), *sample.columns)


def name_collision_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legal units whose normalised names coincide."""
    shared_dir(spark)
    # Kept, so that each name is normalised once though the join below reads it twice.
    normalized = _names(spark, base_dir).select(
        "siren", normalized_legal_name("raison_sociale").alias("normalized_name")
    ).checkpoint()
    names = normalized.where(F.col("normalized_name").isNotNull())
    sizes = aggregate_for_join(names, ["normalized_name"], F.count(F.lit(1)).alias("group_size"))
    return names.join(sizes.where(F.col("group_size") >= 2), "normalized_name").select(
        "siren", "normalized_name", "group_size"
    )


def shared_address_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legal units connected through active sites at the same address."""
    edges = rep.active_address_keys(_etab(spark, base_dir))
    comp = connected_components(edges, "siren", "address_key")
    sizes = aggregate_for_join(comp, ["component"], F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes.where(F.col("component_size") >= 2), "component").select(
        "siren", F.col("component").alias("component_id"), "component_size"
    )


# --- zone geometry ------------------------------------------------------------


def zone_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per zone feature: number of outline points and bounding box."""
    return zn.zone_extent(_t(spark, base_dir, tables.ZONE_FEATURES))


def polygon_zone_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each geolocated site's zone code checked against the zone polygons containing it."""
    return zn.polygon_zone_audit(_geo(spark, base_dir), _t(spark, base_dir, tables.ZONE_FEATURES))


def nearest_zone_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """For sites outside any zone, the nearest zone centre and its distance."""
    sites = zn.sites_outside_zones(_geo(spark, base_dir))
    return zn.nearest_zone(sites, _t(spark, base_dir, tables.ZONE_FEATURES))


def zone_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priority zones whose outlines overlap, and by what area."""
    return ov.zone_overlaps(_t(spark, base_dir, tables.ZONE_FEATURES))


# --- clusters and combinations ------------------------------------------------


def business_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense groups of active mainland sites outside priority zones."""
    return cl.dense_clusters(cl.sites_outside_zones(_etab(spark, base_dir), _geo(spark, base_dir)))


def legal_units_in_both(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many legal units are active in both of any two departments:
    writes one small summary per department and answers from those."""
    path = new_work_path(spark, "department-summaries")
    write_parquet(cb.department_summaries(_etab(spark, base_dir)), path)
    return cb.shared_legal_units(spark.read.parquet(path))


def activity_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activities that legal units often combine."""
    return cb.activity_bundles(_etab(spark, base_dir))


# --- publishable counts -------------------------------------------------------


def disclosure_safe_zone_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active sites per priority zone and activity division with totals, from
    which nobody can work out a count of one or two."""
    return dc.safe_counts(rep.zone_sector_mix(_etab(spark, base_dir), _geo(spark, base_dir)))


# --- survival -----------------------------------------------------------------


def closure_survival_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per activity, the chance that a site is still open n years after its creation."""
    return sv.survival_curves(sv.site_durations(_etab(spark, base_dir), REFERENCE_DATE))


# --- models -------------------------------------------------------------------


def closure_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-fold closure-risk scores of labelled sites."""
    feats = ml.closure_features(
        _etab(spark, base_dir), _t(spark, base_dir, tables.LEGAL_UNITS), _geo(spark, base_dir),
        REFERENCE_DATE,
    )
    return ml.closure_scores(feats)


def activity_code_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted activity codes for establishments lacking one."""
    return ml.activity_code_imputation(_etab(spark, base_dir), _t(spark, base_dir, tables.LEGAL_UNITS))


# --- change feed read as a stream ---------------------------------------------
#
# Each job keeps its progress, state and output under ``work``. Given the folder
# of an earlier run, it continues where that run stopped and reads new messages
# only; without one it starts afresh in a new folder.


def _feed_stream(spark, base_dir):
    return st.read_feed(spark, tables.table_path(base_dir, tables.ESTABLISHMENT_CHANGES))


def stream_establishment_state(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Current state of every site in the feed, maintained by a stream."""
    work = work or new_work_path(spark, "stream-state")
    st.run_site_state(_feed_stream(spark, base_dir), f"{work}/checkpoint", f"{work}/sink")
    st.merge_site_state(spark, f"{work}/sink")
    return st.read_site_state(spark, f"{work}/sink")


def stream_change_counts_windowed(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Daily change counts by kind from the feed read as a stream (late messages tolerated two days)."""
    work = work or new_work_path(spark, "stream-counts")
    st.run_windowed_counts(_feed_stream(spark, base_dir), f"{work}/checkpoint", f"{work}/sink")
    return st.read_windowed_counts(spark, f"{work}/sink")


def stream_late_change_quarantine(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Messages arriving over a day after the change, diverted by a stream to quarantine."""
    work = work or new_work_path(spark, "stream-late")
    st.run_late_quarantine(_feed_stream(spark, base_dir), f"{work}/checkpoint", f"{work}/sink")
    return st.read_quarantine(spark, f"{work}/sink")


def zone_sites_with_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Static ``(siret, qpv_code, nom_qpv)`` of sites located in a zone."""
    members = rep.zone_memberships(_geo(spark, base_dir))
    return label_or_code(members, zone_label_table(spark, base_dir))


def stream_zone_closure_alerts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Closures of sites in priority zones, alerted by a stream."""
    work = work or new_work_path(spark, "stream-alerts")
    st.run_closure_alerts(
        _feed_stream(spark, base_dir), zone_sites_with_labels(spark, base_dir),
        f"{work}/checkpoint", f"{work}/sink",
    )
    return st.read_alerts(spark, f"{work}/sink")


def stream_active_sites_by_department(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Active sites per department, from the stock updated by the feed read as a stream."""
    work = work or new_work_path(spark, "stream-active")
    st.run_site_state(_feed_stream(spark, base_dir), f"{work}/checkpoint", f"{work}/sink")
    st.merge_site_state(spark, f"{work}/sink")
    return st.read_active_counts(spark, _etab(spark, base_dir), f"{work}/sink")


def stream_takeover_alerts(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Likely takeovers: a site closes and another legal unit opens one at the
    same address within a month, alerted by a stream."""
    work = work or new_work_path(spark, "stream-takeovers")
    st.run_takeover_alerts(_feed_stream(spark, base_dir), f"{work}/checkpoint", f"{work}/sink")
    return st.read_takeover_alerts(spark, f"{work}/sink")


def stream_reopening_watch(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Closures in priority zones whose site did not reopen within a week,
    alerted by a stream once the week is over."""
    work = work or new_work_path(spark, "stream-reopenings")
    watched = rep.zone_memberships(_geo(spark, base_dir))
    st.run_reopening_watch(_feed_stream(spark, base_dir), watched, f"{work}/checkpoint", f"{work}/sink")
    return st.read_reopening_watch(spark, f"{work}/sink")


def change_feed_archive(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """The change feed archived by day of change: takes in what has arrived since
    the last run on the same ``work`` folder and merges the small files of earlier runs."""
    work = work or new_work_path(spark, "feed-archive")
    ar.run_archive(_feed_stream(spark, base_dir), f"{work}/checkpoint", f"{work}/archive")
    ar.merge_archive(spark, f"{work}/archive")
    return ar.read_archive(spark, f"{work}/archive")


# --- incremental refresh ------------------------------------------------------


def refresh_written_register(
    spark: SparkSession,
    base_dir: str,
    published_path: str,
    output_path: str,
    department: str = DEFAULT_DEPARTMENT,
) -> DataFrame:
    """Bring a written published register up to date with the change feed.

    Rows of sirets named in the feed are recomputed on the merged stock
    (only those sites are read through the joins); all other rows are kept
    as written. The result is written to ``output_path`` and read back.
    """
    changes = _changes(spark, base_dir)
    affected = changes.select("siret").distinct()
    stock = _etab(spark, base_dir).join(affected, "siret", "left_semi")
    merged = chg.upsert_establishments(stock, changes)
    _, ul, geo, labels = register_inputs(spark, base_dir)
    fresh = reg.published_register(
        merged, ul, geo, labels, department=department, as_of=REFERENCE_DATE
    )
    refreshed = chg.refresh_published(spark.read.parquet(published_path), fresh, changes)
    write_parquet(refreshed, output_path)
    return spark.read.parquet(output_path)


def activity_code_imputation_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of the activity-code imputation, per method."""
    return ml.imputation_accuracy(_etab(spark, base_dir), _t(spark, base_dir, tables.LEGAL_UNITS))


# --- releases, replacements and erasure ---------------------------------------

DEPARTMENT_SCHEMA = "departement string, " + reg.PUBLISHED_SCHEMA


def _merged_establishments(spark: SparkSession, base_dir: str) -> DataFrame:
    return chg.upsert_establishments(_etab(spark, base_dir), _changes(spark, base_dir))


def publish_monthly_release(spark: SparkSession, base_dir: str, previous_path: str, output_dir: str) -> DataFrame:
    """Publish the register anew after the month's changes, as ``release`` under
    ``output_dir``, and beside it the list of sites that differ from the release
    at ``previous_path``, which stays as it is. Returns that list."""
    _, ul, geo, labels = register_inputs(spark, base_dir)
    merged = _merged_establishments(spark, base_dir)
    release = f"{output_dir}/release"
    register = reg.department_register(merged, ul, geo, labels, as_of=REFERENCE_DATE)
    ex.write_by_department(register, release, clustered=True)
    changes = rel.release_changes(
        ex.read_by_department(spark, previous_path, DEPARTMENT_SCHEMA),
        ex.read_by_department(spark, release, DEPARTMENT_SCHEMA),
    )
    write_parquet(changes, f"{output_dir}/changes")
    return spark.read.parquet(f"{output_dir}/changes")


def publish_guarded_release(spark: SparkSession, base_dir: str, path: str, inspection_dir: str) -> DataFrame:
    """Publish the register anew after the month's changes in the department
    export at ``path``; departments whose figures drop suspiciously keep their
    previous release. Returns the export with the release of each row."""
    _, ul, geo, labels = register_inputs(spark, base_dir)
    release = reg.department_register(_merged_establishments(spark, base_dir), ul, geo, labels, as_of=REFERENCE_DATE)
    return rel.publish_guarded(release, path, inspection_dir, DEPARTMENT_SCHEMA, clustered=True)


def publish_with_geojson_labels(spark: SparkSession, base_dir: str, geojson_path: str, labels_path: str) -> DataFrame:
    """First run on a fresh setup: turn the zones' GeoJSON file into the label
    CSV at ``labels_path``, then publish the national register with it."""
    lab.write_label_csv(lab.labels_from_features(lab.read_geojson_features(spark, geojson_path)), labels_path)
    df = reg.published_register(
        _etab(spark, base_dir), _t(spark, base_dir, tables.LEGAL_UNITS), _geo(spark, base_dir),
        lab.read_label_csv(spark, labels_path), as_of=REFERENCE_DATE,
    )
    paths = ex.export(df, new_work_path(spark, "first-run"), None, _dt.datetime.now())
    return spark.read.parquet(paths.parquet)


def replace_export(spark: SparkSession, base_dir: str, output_dir: str) -> DataFrame:
    """Export department 78's register after the month's changes in place of
    the earlier export of the same name; returns the rows of both formats."""
    _, ul, geo, labels = register_inputs(spark, base_dir)
    df = reg.published_register(
        _merged_establishments(spark, base_dir), ul, geo, labels,
        department=DEFAULT_DEPARTMENT, as_of=REFERENCE_DATE,
    )
    ex.replaceable_export(df, output_dir, DEFAULT_DEPARTMENT, DUAL_EXPORT_RUN_AT)
    paths = ex.current_export(spark, output_dir, DEFAULT_DEPARTMENT, DUAL_EXPORT_RUN_AT)
    return ex.read_both_formats(spark, paths, reg.PUBLISHED_SCHEMA)


def erase_restricted_sites(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Erase sites that may not be published from the department register that
    :func:`resumable_register_export` wrote to ``path``; returns what is left."""
    restricted = rel.restricted_sites(_etab(spark, base_dir), _t(spark, base_dir, tables.LEGAL_UNITS))
    ex.erase_sites(spark, path, restricted, DEPARTMENT_SCHEMA)
    return ex.read_department_export(spark, path, DEPARTMENT_SCHEMA)


# --- companies and addresses --------------------------------------------------


def company_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested document per legal unit with its sites and their zones,
    written as JSON lines; returns them read back."""
    path = new_work_path(spark, "documents")
    doc.company_documents(*register_inputs(spark, base_dir)).write.option("encoding", "UTF-8").json(path)
    return spark.read.schema(doc.DOCUMENT_SCHEMA).json(path)


def zone_status_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone status of sites without a geolocation, from sites at the same address."""
    return adr.zone_status_recovery(_etab(spark, base_dir), _geo(spark, base_dir))


def site_successions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed sites where another legal unit soon opened one in the same activity."""
    return adr.site_successions(_etab(spark, base_dir))
