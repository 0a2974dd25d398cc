"""The register on a hand-written edge set covering each rule.

All identifiers, names and addresses are made up for the test.
"""

import datetime as dt

import pytest

from etabflow.plans import register as reg
from tests.helpers import rows, spark_rows

D = dt.date


@pytest.fixture(scope="module")
def edge_inputs(spark):
    ul = spark.createDataFrame(
        [("001", "ACME", None, None), ("001", "ACME", None, None), ("002", None, "DURAND", "Zoé"),
         ("003", None, "MARTIN", None), ("004", "", "PETIT", "Luc"), ("005", 'A;B "C"', None, None),
         ("006", "NO SITE", None, None)],
        "siren string, denominationUniteLegale string, nomUniteLegale string, prenomUsuelUniteLegale string",
    )
    etab = spark.createDataFrame(
        [
            ("001", "00101", True, "78000", "VERSAILLES", "12", "DES LILAS", "2016-01-01", "2020-01-01", "A"),
            ("001", "00102", False, "78200", "MANTES", None, "DU PORT", "2010-01-01", "2015-07-02", "F"),
            ("002", "00201", None, "78190", "TRAPPES", "3", None, "2020-02-30", "2021-01-01", "A"),
            ("003", "00301", True, "78300", "POISSY", None, None, "2000-01-01", None, "F"),
            ("004", "00401", True, "78500", "SARTROUVILLE", "1", "HAUTE", "2020-01-01", "2019-01-01", "F"),
            ("005", "00501", True, "78130", "LES MUREAUX", "8", "BASSE", "2025-07-01", "2025-07-01", None),
            ("009", "00901", True, "78140", "VELIZY", "2", "NEUVE", "2024-01-01", "2024-01-01", "A"),
            ("001", "00103", False, "78000", "VERSAILLES", "4", "DU PARC", "2023-01-01", "2023-01-01", "A"),
            ("001", "00104", False, "78000", "VERSAILLES", "6", "DU PARC", None, "2023-01-01", "A"),
            ("001", "00105", False, "75001", "PARIS", "5", "DU QUAI", "2016-01-01", "2016-01-01", "A"),
            ("001", "00106", False, None, None, None, None, "2016-01-01", "2016-01-01", "A"),
        ],
        "siren string, siret string, etablissementSiege boolean, codePostalEtablissement string, "
        "libelleCommuneEtablissement string, numeroVoieEtablissement string, libelleVoieEtablissement string, "
        "dateCreationEtablissement string, dateDebut string, etatAdministratifEtablissement string",
    )
    geo = spark.createDataFrame(
        [
            ("00101", "2154", "QN07801M", "1", "11", "78646"),
            ("00102", "2154", "HZ", "2", "12", "78361"),
            ("00201", "2154", "CSZ", None, "21", "78621"),
            ("00301", "2154", "", "3", "22", "78498"),
            ("00401", "2154", "QN07899M", "9", "33", "78586"),
            ("00501", "2154", "QN07802M", "1", "99", "78440"),
            ("00501", "2154", None, "1", "11", "78440"),
            ("00901", "2154", "QN07801M", "1", "11", "92048"),
            ("00103", "5490", "QN07801M", "1", "11", "78646"),
            ("00105", "2154", "HZ", "1", "11", "75101"),
        ],
        "siret string, epsg string, plg_qp24 string, qualite_qp24 string, qualite_xy string, plg_code_commune string",
    )
    labels = spark.createDataFrame(
        [("QN07801M", "Les Prés"), ("QN07801M", "Les Prés"), ("QN07802M", None), (None, "Sans code")],
        "code_qp string, lib_qp string",
    )
    from etabflow.operators.relational import smallest_per_key
    from pyspark.sql import functions as F

    lbl = smallest_per_key(
        labels.select(F.col("code_qp").alias("qpv_code"), F.col("lib_qp").alias("nom_qpv")),
        "qpv_code", "nom_qpv", drop_null_keys=True,
    )
    return etab, ul, geo, lbl


SURE_FOUND, SURE_RANDOM = "Voie sûre, numéro trouvé", "Voie sûre, position aléatoire dans la voie"
LIKELY_FOUND, LIKELY_RANDOM = "Voie probable, numéro trouvé", "Voie probable, position aléatoire dans la voie"
UNKNOWN_STREET = "Voie inconnue, position aléatoire dans la commune"
EXPECTED = [
    ("001", "00101", "Siège", "ACME", "78000", "VERSAILLES", "12 DES LILAS", D(2016, 1, 1), "A", None, 10.0, True, "QN07801M", "Les Prés", "Sûr", SURE_FOUND),
    ("001", "00102", "Établissement", "ACME", "78200", "MANTES", "DU PORT", D(2010, 1, 1), "F", D(2015, 7, 2), 5.5, False, "HZ", "HZ", "Probable", SURE_RANDOM),
    ("002", "00201", "Établissement", "DURAND Zoé", "78190", "TRAPPES", "3", None, "A", None, None, False, "CSZ", "CSZ", None, LIKELY_FOUND),
    ("003", "00301", "Siège", None, "78300", "POISSY", "", D(2000, 1, 1), "F", None, 26.0, False, "", "", "Aléatoire ou indéterminé", LIKELY_RANDOM),
    ("004", "00401", "Siège", "", "78500", "SARTROUVILLE", "1 HAUTE", D(2020, 1, 1), "F", D(2019, 1, 1), -1.0, True, "QN07899M", "QN07899M", None, UNKNOWN_STREET),
    ("005", "00501", "Siège", 'A;B "C"', "78130", "LES MUREAUX", "8 BASSE", D(2025, 7, 1), None, None, 0.5, True, "QN07802M", "QN07802M", "Sûr", None),
    ("005", "00501", "Siège", 'A;B "C"', "78130", "LES MUREAUX", "8 BASSE", D(2025, 7, 1), None, None, 0.5, False, None, None, "Sûr", SURE_FOUND),
    ("009", "00901", "Siège", None, "78140", "VELIZY", "2 NEUVE", D(2024, 1, 1), "A", None, 2.0, False, None, None, None, None),
    ("001", "00103", "Établissement", "ACME", "78000", "VERSAILLES", "4 DU PARC", D(2023, 1, 1), "A", None, 3.0, False, None, None, None, None),
    ("001", "00104", "Établissement", "ACME", "78000", "VERSAILLES", "6 DU PARC", None, "A", None, None, False, None, None, None, None),
]


def publish(inputs, **kw):
    etab, ul, geo, lbl = inputs
    params = dict(department="78", metropolitan_only=True, as_of=D(2026, 1, 1))
    params.update(kw)
    return reg.published_register(etab, ul, geo, lbl, **params)


def test_published_register_edge_set(edge_inputs):
    out = publish(edge_inputs)
    assert out.columns == reg.PUBLISHED_COLUMNS
    assert spark_rows(out) == rows(*EXPECTED)


def test_no_department_keeps_every_site(edge_inputs):
    out = publish(edge_inputs, department=None)
    assert out.count() == 12


def test_department_without_match_is_empty(edge_inputs):
    assert publish(edge_inputs, department="99").count() == 0


def test_metropolitan_filter_off_gives_overseas_zone(edge_inputs):
    out = publish(edge_inputs, metropolitan_only=False)
    got = {r["siret"]: r["qpv_code"] for r in out.collect()}
    assert got["00103"] == "QN07801M"


def test_upper_case_geolocation_headers(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    upper = geo.toDF(*[c.upper() for c in geo.columns])
    assert spark_rows(publish((etab, ul, upper, lbl))) == rows(*EXPECTED)


def test_unknown_header_spelling_disables_filter(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    odd = geo.withColumnRenamed("epsg", "Epsg")
    got = {r["siret"]: r["qpv_code"] for r in publish((etab, ul, odd, lbl)).collect()}
    assert got["00103"] == "QN07801M"


def test_without_commune_column_no_commune_filter(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    got = {r["siret"]: r["qpv_code"] for r in publish((etab, ul, geo.drop("plg_code_commune"), lbl)).collect()}
    assert got["00901"] == "QN07801M"


def test_without_zone_column_keeps_sixteen_typed_columns(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    out = publish((etab, ul, geo.drop("plg_qp24"), lbl))
    assert out.columns == reg.PUBLISHED_COLUMNS
    assert dict(out.dtypes)["is_qpv"] == "boolean"
    assert out.where("is_qpv IS NOT NULL OR nom_qpv IS NOT NULL OR qpv_qualite IS NOT NULL").count() == 0
    assert out.count() == 10


def test_missing_siret_fails_before_any_job(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    from etabflow.operators.columns import MissingColumnError

    with pytest.raises(MissingColumnError, match="siret"):
        publish((etab, ul, geo.drop("siret"), lbl))


def test_missing_establishment_column_fails(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    from etabflow.operators.columns import MissingColumnError

    with pytest.raises(MissingColumnError, match="dateDebut"):
        publish((etab.drop("dateDebut"), ul, geo, lbl))


def test_labels_absent_fall_back_to_code(edge_inputs):
    etab, ul, geo, _ = edge_inputs
    out = publish((etab, ul, geo, None))
    got = {r["siret"]: r["nom_qpv"] for r in out.collect() if r["siret"] == "00101"}
    assert got["00101"] == "QN07801M"


def test_repartitioning_does_not_change_result(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    shuffled = (etab.repartition(7), ul.repartition(3), geo.repartition(5), lbl)
    assert spark_rows(publish(shuffled)) == rows(*EXPECTED)


def test_enriched_register_has_22_columns(edge_inputs):
    etab, ul, geo, lbl = edge_inputs
    out = reg.enrich(etab, ul, geo, lbl, department="78", as_of=D(2026, 1, 1))
    assert out.columns == reg.PUBLISHED_COLUMNS + reg.ENRICHED_EXTRA_COLUMNS


def test_dates_stored_as_dates(edge_inputs):
    from pyspark.sql import functions as F

    etab, ul, geo, lbl = edge_inputs
    typed = etab.withColumn("dateCreationEtablissement", F.try_to_date("dateCreationEtablissement")).withColumn(
        "dateDebut", F.try_to_date("dateDebut")
    )
    assert spark_rows(publish((typed, ul, geo, lbl))) == rows(*EXPECTED)


def test_integer_keys_become_text_without_padding(spark):
    etab = spark.createDataFrame(
        [(1, 101, True, 78000, "V", "1", "RUE", "2020-01-01", None, "A")],
        "siren bigint, siret bigint, etablissementSiege boolean, codePostalEtablissement int, "
        "libelleCommuneEtablissement string, numeroVoieEtablissement string, libelleVoieEtablissement string, "
        "dateCreationEtablissement string, dateDebut string, etatAdministratifEtablissement string",
    )
    ul = spark.createDataFrame([(1, "ACME", None, None)],
                               "siren bigint, denominationUniteLegale string, nomUniteLegale string, prenomUsuelUniteLegale string")
    geo = spark.createDataFrame([(101, "2154", "QN1", "1", "11", "78646")],
                                "siret bigint, epsg string, plg_qp24 string, qualite_qp24 string, qualite_xy string, plg_code_commune string")
    out = reg.published_register(etab, ul, geo, None, department="78", as_of=D(2026, 1, 1)).collect()
    assert [(r["siren"], r["siret"], r["code_postal"], r["raison_sociale"], r["qpv_code"]) for r in out] == [
        ("1", "101", "78000", "ACME", "QN1")
    ]
