"""Nested documents of legal units for a search service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etabflow.operators.relational import label_or_code
from etabflow.plans.register import establishment_fields, legal_unit_names
from etabflow.plans.reports import zone_memberships

ZONES = "array<struct<qpv_code:string,nom_qpv:string>>"
SITES = (
    "array<struct<siret:string,type_etablissement:string,adresse:string,code_postal:string,"
    f"ville:string,etatAdministratifEtablissement:string,zones:{ZONES}>>"
)
DOCUMENT_SCHEMA = f"siren string, raison_sociale string, sites {SITES}"


def company_documents(
    establishments: DataFrame, legal_units: DataFrame, geolocations: DataFrame, labels: DataFrame | None
) -> DataFrame:
    """One row per legal unit with its sites, and in each site its zones.

    Legal units without sites have an empty list; sites whose legal unit is
    missing get a document without a name. A document grows with its sites.
    """
    zones = (
        label_or_code(zone_memberships(geolocations), labels)
        .groupBy("siret")
        .agg(F.sort_array(F.collect_list(F.struct("qpv_code", "nom_qpv"))).alias("zones"))
    )
    site = F.struct(
        "siret",
        "type_etablissement",
        "adresse",
        "code_postal",
        "ville",
        "etatAdministratifEtablissement",
        F.coalesce("zones", F.array().cast(ZONES)).alias("zones"),
    )
    sites = (
        establishment_fields(establishments, None)
        .join(zones, "siret", "left")
        .groupBy("siren")
        .agg(F.sort_array(F.collect_list(site)).alias("sites"))
    )
    return legal_unit_names(legal_units).join(sites, "siren", "full_outer").select(
        "siren", "raison_sociale", F.coalesce("sites", F.array().cast(SITES)).alias("sites")
    )
