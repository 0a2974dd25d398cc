"""Each job compared with its reference SQL (DuckDB) on the smallest data set
and on the data set with nulls, repeated rows and repeated keys."""

import pytest

from etabflow import jobs
from etabflow import reference_sql as sql
from tests.conftest import duck_for
from tests.helpers import duck_rows, spark_rows

CASES = {
    "published_register": (jobs.published_register, sql.PUBLISHED_REGISTER),
    "enriched_register": (jobs.enriched_register, sql.ENRICHED_REGISTER),
    "national_published_register": (jobs.national_published_register, sql.NATIONAL_PUBLISHED_REGISTER),
    "department_partitioned_register": (jobs.department_partitioned_register, sql.DEPARTMENT_PARTITIONED_REGISTER),
    "resumable_register_export": (jobs.resumable_register_export, sql.DEPARTMENT_PARTITIONED_REGISTER),
    "dual_export": (jobs.dual_export, sql.DUAL_EXPORT),
    "excel_csv_export": (jobs.excel_csv_export, sql.PUBLISHED_REGISTER),
    "parquet_round_trip": (jobs.parquet_round_trip, sql.PUBLISHED_REGISTER),
    "zone_labels_from_geojson": (jobs.zone_labels_from_geojson, sql.ZONE_LABELS_FROM_GEOJSON),
    "geoloc_schema_conform": (jobs.geoloc_schema_conform, sql.GEOLOC_SCHEMA_CONFORM),
    "parquet_scan_project": (jobs.parquet_scan_project, sql.PARQUET_SCAN_PROJECT),
    "postcode_filter": (jobs.postcode_filter, sql.POSTCODE_FILTER),
    "metropolitan_filter": (jobs.metropolitan_filter, sql.METROPOLITAN_FILTER),
    "commune_filter": (jobs.commune_filter, sql.COMMUNE_FILTER),
    "display_name": (jobs.display_name, sql.DISPLAY_NAME),
    "site_type": (jobs.site_type, sql.SITE_TYPE),
    "establishment_address": (jobs.establishment_address, sql.ESTABLISHMENT_ADDRESS),
    "lenient_dates": (jobs.lenient_dates, sql.LENIENT_DATES),
    "closure_date": (jobs.closure_date, sql.CLOSURE_DATE),
    "zone_flag": (jobs.zone_flag, sql.ZONE_FLAG),
    "quality_labels": (jobs.quality_labels, sql.QUALITY_LABELS),
    "establishment_age": (jobs.establishment_age, sql.ESTABLISHMENT_AGE),
    "dedupe_legal_units": (jobs.dedupe_legal_units, sql.DEDUPE_LEGAL_UNITS),
    "dedupe_zone_labels": (jobs.dedupe_zone_labels, sql.DEDUPE_ZONE_LABELS),
    "join_legal_units": (jobs.join_legal_units, sql.JOIN_LEGAL_UNITS),
    "join_geolocation": (jobs.join_geolocation, sql.JOIN_GEOLOCATION),
    "zone_label_lookup": (jobs.zone_label_lookup, sql.ZONE_LABEL_LOOKUP),
    "department_overview": (jobs.department_overview, sql.DEPARTMENT_OVERVIEW),
    "zone_establishment_counts": (jobs.zone_establishment_counts, sql.ZONE_ESTABLISHMENT_COUNTS),
    "zone_sector_mix": (jobs.zone_sector_mix, sql.ZONE_SECTOR_MIX),
    "department_zone_ranking": (jobs.department_zone_ranking, sql.DEPARTMENT_ZONE_RANKING),
    "creations_by_year": (jobs.creations_by_year, sql.CREATIONS_BY_YEAR),
    "zone_creations_by_month": (jobs.zone_creations_by_month, sql.ZONE_CREATIONS_BY_MONTH),
    "zone_closure_rate_by_month": (jobs.zone_closure_rate_by_month, sql.ZONE_CLOSURE_RATE_BY_MONTH),
    "closures_by_month": (jobs.closures_by_month, sql.CLOSURES_BY_MONTH),
    "survival_cohorts": (jobs.survival_cohorts, sql.SURVIVAL_COHORTS),
    "closure_survival_curves": (jobs.closure_survival_curves, sql.CLOSURE_SURVIVAL_CURVES),
    "age_band_distribution": (jobs.age_band_distribution, sql.AGE_BAND_DISTRIBUTION),
    "geocoding_quality_mix": (jobs.geocoding_quality_mix, sql.GEOCODING_QUALITY_MIX),
    "register_quality_scorecard": (jobs.register_quality_scorecard, sql.REGISTER_QUALITY_SCORECARD),
    "active_zone_establishments": (jobs.active_zone_establishments, sql.ACTIVE_ZONE_ESTABLISHMENTS),
    "legal_unit_site_counts": (jobs.legal_unit_site_counts, sql.LEGAL_UNIT_SITE_COUNTS),
    "largest_networks": (jobs.largest_networks, sql.LARGEST_NETWORKS),
    "multi_department_legal_units": (jobs.multi_department_legal_units, sql.MULTI_DEPARTMENT_LEGAL_UNITS),
    "orphan_establishments": (jobs.orphan_establishments, sql.ORPHAN_ESTABLISHMENTS),
    "orphan_geolocations": (jobs.orphan_geolocations, sql.ORPHAN_GEOLOCATIONS),
    "missing_geolocations": (jobs.missing_geolocations, sql.MISSING_GEOLOCATIONS),
    "duplicate_geolocation_report": (jobs.duplicate_geolocation_report, sql.DUPLICATE_GEOLOCATION_REPORT),
    "conflicting_legal_unit_duplicates": (jobs.conflicting_legal_unit_duplicates, sql.CONFLICTING_LEGAL_UNIT_DUPLICATES),
    "postcode_commune_mismatch": (jobs.postcode_commune_mismatch, sql.POSTCODE_COMMUNE_MISMATCH),
    "unmapped_zone_codes": (jobs.unmapped_zone_codes, sql.UNMAPPED_ZONE_CODES),
    "conflicting_zone_labels": (jobs.conflicting_zone_labels, sql.CONFLICTING_ZONE_LABELS),
    "invalid_date_quarantine": (jobs.invalid_date_quarantine, sql.INVALID_DATE_QUARANTINE),
    "head_office_consistency": (jobs.head_office_consistency, sql.HEAD_OFFICE_CONSISTENCY),
    "register_input_validation": (jobs.register_input_validation, sql.REGISTER_INPUT_VALIDATION),
    "change_feed_dedup": (jobs.change_feed_dedup, sql.CHANGE_FEED_DEDUP),
    "daily_change_counts": (jobs.daily_change_counts, sql.DAILY_CHANGE_COUNTS),
    "monthly_change_summary": (jobs.monthly_change_summary, sql.MONTHLY_CHANGE_SUMMARY),
    "zone_change_summary": (jobs.zone_change_summary, sql.ZONE_CHANGE_SUMMARY),
    "establishment_history_intervals": (jobs.establishment_history_intervals, sql.ESTABLISHMENT_HISTORY_INTERVALS),
    "establishment_history_export": (jobs.establishment_history_export, sql.ESTABLISHMENT_HISTORY_EXPORT),
    "register_as_known_on": (jobs.register_as_known_on, sql.REGISTER_AS_KNOWN_ON),
    "establishment_state_as_of": (jobs.establishment_state_as_of, sql.ESTABLISHMENT_STATE_AS_OF),
    "company_documents": (jobs.company_documents, sql.COMPANY_DOCUMENTS),
    "zone_status_recovery": (jobs.zone_status_recovery, sql.ZONE_STATUS_RECOVERY),
    "site_successions": (jobs.site_successions, sql.SITE_SUCCESSIONS),
    "establishment_upsert": (jobs.establishment_upsert, sql.ESTABLISHMENT_UPSERT),
}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name, data_set):
    base = f"{data_root}/{data_set}"
    job, query = CASES[name]
    got = spark_rows(job(spark, base))
    want = duck_rows(duck_for(base), query)
    assert got == want
